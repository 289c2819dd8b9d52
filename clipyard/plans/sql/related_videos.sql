-- The 5 most similar other videos of each video by the cosine of mean unit frame vectors.
WITH n AS (
  SELECT video_id, features,
         sqrt(list_sum(list_transform(features, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm
  FROM frame_features WHERE len(features) = 512
), e AS (
  SELECT video_id, generate_subscripts(features, 1) AS i, unnest(features) AS x, norm FROM n WHERE norm > 0
), m AS (
  SELECT video_id, list(mx ORDER BY i) AS mean FROM (
    SELECT video_id, i, avg(CAST(x AS DOUBLE) / norm) AS mx FROM e GROUP BY video_id, i) GROUP BY video_id
), mn AS (
  SELECT video_id, mean, sqrt(list_sum(list_transform(mean, lambda x: x * x))) AS nn FROM m
), s AS (
  SELECT a.video_id, b.video_id AS other_video_id, list_dot_product(a.mean, b.mean) / (a.nn * b.nn) AS score
  FROM mn a JOIN mn b ON a.video_id <> b.video_id
  WHERE a.nn > 0 AND b.nn > 0
)
SELECT video_id, CAST(rank AS INTEGER) AS rank, other_video_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY score DESC, other_video_id) AS rank FROM s)
WHERE rank <= 5
