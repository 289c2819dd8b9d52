-- Int8 codes of unit frame vectors between the exact 0.5% and 99.5% component quantiles.
WITH n AS (
  SELECT video_id, frame_index, features,
         sqrt(list_sum(list_transform(features, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm
  FROM frame_features WHERE len(features) = 512
), u AS (
  SELECT video_id, frame_index, list_transform(features, lambda x: CAST(CAST(x AS DOUBLE) / norm AS FLOAT)) AS v
  FROM n WHERE norm > 0
), q AS (
  SELECT quantile_cont(CAST(x AS DOUBLE), 0.005) AS lo, quantile_cont(CAST(x AS DOUBLE), 0.995) AS hi
  FROM (SELECT unnest(v) AS x FROM u)
)
SELECT video_id, frame_index,
       list_transform(v, lambda x: CAST(floor((least(greatest(CAST(x AS DOUBLE), q.lo), q.hi) - q.lo) / (q.hi - q.lo) * 255 + 0.5) - 128 AS TINYINT)) AS codes,
       q.lo AS lo, q.hi AS hi
FROM u, q
