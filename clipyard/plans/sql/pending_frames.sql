-- Stored videos with frames pending, flagged when a transcript exists.
SELECT video_id, channel_id, storage_uri, duration_seconds,
       EXISTS (SELECT 1 FROM transcriptions t WHERE t.video_id = v.video_id) AS transcript_exists
FROM video_store v
WHERE frames_processed_at IS NULL
