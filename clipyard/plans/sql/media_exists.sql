-- Whether each stored video has an mp4 in the media manifest.
SELECT video_id,
       EXISTS (SELECT 1 FROM media_files m WHERE m.video_id = v.video_id AND m.ext = 'mp4') AS "exists"
FROM video_store v
