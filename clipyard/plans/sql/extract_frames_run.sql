-- Frame points written by one frame run: the points of every pending video that passes all checks.
WITH fv AS (
  SELECT f.video_id, f.frame_index, f."timestamp", f.features, v.channel_id,
         sqrt(list_sum(list_transform(f.features, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS pn,
         sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(f.video_id || ':' || CAST(f."timestamp" AS VARCHAR))) AS d
  FROM frame_features f
  LEFT JOIN (SELECT DISTINCT ON (video_id) video_id, channel_id FROM video_store) v ON v.video_id = f.video_id
  WHERE len(f.features) = 512
), p AS (
  SELECT *, substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-5' || substr(d, 14, 3) || '-'
       || substr('89ab', ((strpos('0123456789abcdef', substr(d, 17, 1)) - 1) % 4) + 1, 1)
       || substr(d, 18, 3) || '-' || substr(d, 21, 12) AS point_id FROM fv WHERE pn > 0
)
, reasons AS (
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
SELECT point_id AS id, video_id, channel_id, "timestamp",
       list_transform(features, lambda x: CAST(CAST(x AS DOUBLE) / pn AS FLOAT)) AS vector
FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY frame_index DESC) AS rn FROM p WHERE video_id IN (SELECT video_id FROM reasons WHERE reason = 'ok')) WHERE rn = 1
