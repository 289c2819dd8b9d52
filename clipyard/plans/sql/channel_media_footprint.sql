-- Stored media files and bytes per channel, and what the expiry plan would free.
WITH plan AS (
  SELECT video_id, ext FROM media_files
  WHERE video_id IN (SELECT video_id FROM video_store WHERE frames_processed_at IS NOT NULL)
    AND video_id IN (SELECT video_id FROM transcriptions)
), files AS (
  SELECT m.video_id, m.ext, m.length, v.channel_id,
         EXISTS (SELECT 1 FROM plan p WHERE p.video_id = m.video_id AND p.ext = m.ext) AS expire
  FROM media_files m LEFT JOIN (SELECT DISTINCT ON (video_id) video_id, channel_id FROM video_store) v
    ON v.video_id = m.video_id
)
SELECT channel_id, count(*) AS n_files, CAST(sum(length) AS BIGINT) AS stored_bytes,
       count(*) FILTER (WHERE expire) AS n_expirable,
       CAST(coalesce(sum(length) FILTER (WHERE expire), 0) AS BIGINT) AS expirable_bytes
FROM files GROUP BY channel_id
