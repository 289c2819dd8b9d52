-- Media rows of videos with frames stored and at least one transcript.
SELECT video_id, ext, uri, length
FROM media_files
WHERE video_id IN (SELECT video_id FROM video_store WHERE frames_processed_at IS NOT NULL)
  AND video_id IN (SELECT video_id FROM transcriptions)
