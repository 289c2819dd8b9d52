-- Channels never processed or processed more than 7 days before 2024-02-01 UTC.
SELECT id AS channel_id, handle AS channel_handle, uploads_playlist_id
FROM channel_store
WHERE videos_last_processed IS NULL
   OR videos_last_processed < TIMESTAMPTZ '2024-02-01 00:00:00+00' - INTERVAL 7 DAY
