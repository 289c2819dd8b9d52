-- Frame indices every 3 s below each usable mp4's frame count, with timestamps.
WITH ok AS (
  SELECT DISTINCT ON (video_id) video_id, fps, total_frames, CAST(floor(fps * 3) AS BIGINT) AS step
  FROM media_files
  WHERE ext = 'mp4' AND fps > 0 AND total_frames > 0 AND floor(fps * 3) > 0
)
SELECT video_id, CAST(i AS INTEGER) AS frame_index, i / fps AS "timestamp"
FROM (SELECT video_id, fps, unnest(range(0, total_frames, step)) AS i FROM ok)
