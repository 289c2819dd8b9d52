-- Unit vector (floats) of every frame feature row; zero vectors give null.
WITH n AS (
  SELECT video_id, frame_index, features,
         sqrt(list_sum(list_transform(features, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm
  FROM frame_features
)
SELECT video_id, frame_index, CAST(len(features) AS INTEGER) AS dim,
       CASE WHEN norm > 0 THEN list_transform(features, lambda x: CAST(CAST(x AS DOUBLE) / norm AS FLOAT)) END AS vector
FROM n
