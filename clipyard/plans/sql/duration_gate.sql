-- Latest fetch per video whose duration (null as 0) is at most 120 s.
SELECT id AS video_id, duration
FROM (SELECT id, duration, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM video_infos)
WHERE rn = 1 AND coalesce(duration, 0) <= 120
