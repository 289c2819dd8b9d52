-- First arrival per video id and how many later rows are dropped.
SELECT id AS video_id, min(fetched_at) AS kept_fetched_at, count(*) AS n_rows, count(*) - 1 AS n_dropped
FROM video_infos GROUP BY id
