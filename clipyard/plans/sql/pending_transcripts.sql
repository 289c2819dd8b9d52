-- Stored videos with no transcript row.
SELECT video_id, title, channel, channel_id, duration_seconds, view_count, like_count, comment_count,
       upload_date, description, tags, webpage_url, ext, storage_uri, ingested_at
FROM video_store v
WHERE NOT EXISTS (SELECT 1 FROM transcriptions t WHERE t.video_id = v.video_id)
