-- Videos still frame-pending at the fixed point of repeated frame runs, with reasons and run count.
WITH reasons AS (
WITH m AS (
  SELECT DISTINCT ON (video_id) video_id, length, fps, total_frames FROM media_files WHERE ext = 'mp4'
), f AS (
  SELECT video_id, count(*) AS n,
         count(*) FILTER (WHERE len(features) <> 512) AS bad,
         count(*) FILTER (WHERE list_sum(list_transform(features, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE))) = 0) AS zero
  FROM frame_features GROUP BY video_id
)
SELECT v.video_id,
       CASE WHEN m.video_id IS NULL THEN 'no_media'
            WHEN m.length = 0 THEN 'empty_file'
            WHEN m.fps IS NULL OR m.total_frames IS NULL THEN 'no_probe'
            WHEN m.fps <= 0 THEN 'zero_fps'
            WHEN m.total_frames <= 0 THEN 'zero_frames'
            WHEN coalesce(f.n, 0) = 0 THEN 'no_frames'
            WHEN f.bad > 0 THEN 'bad_dimension'
            WHEN f.zero > 0 THEN 'zero_vector'
            ELSE 'ok' END AS reason
FROM video_store v LEFT JOIN m ON m.video_id = v.video_id LEFT JOIN f ON f.video_id = v.video_id
WHERE v.frames_processed_at IS NULL
)
SELECT video_id, reason,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM reasons WHERE reason = 'ok') THEN 2 ELSE 1 END AS INTEGER) AS n_runs
FROM reasons WHERE reason <> 'ok'
