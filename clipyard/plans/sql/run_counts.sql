-- Counts a run reports.
SELECT 'pending_transcripts' AS metric,
       (SELECT count(*) FROM video_store v WHERE NOT EXISTS (SELECT 1 FROM transcriptions t WHERE t.video_id = v.video_id)) AS value
UNION ALL SELECT 'pending_frames', (SELECT count(*) FROM video_store WHERE frames_processed_at IS NULL)
UNION ALL SELECT 'stored_videos', (SELECT count(*) FROM video_store)
UNION ALL SELECT 'frames_rows', (SELECT count(*) FROM frame_features)
UNION ALL SELECT 'frame_videos', (SELECT count(DISTINCT video_id) FROM frame_features)
