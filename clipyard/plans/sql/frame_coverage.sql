-- Expected grid frames (3 s step) versus frame rows present for every usable stored mp4.
WITH files AS (
  SELECT DISTINCT ON (video_id) video_id,
         (total_frames - 1) // CAST(floor(fps * 3) AS BIGINT) + 1 AS expected_frames
  FROM media_files
  WHERE ext = 'mp4' AND fps > 0 AND total_frames > 0 AND floor(fps * 3) > 0
), present AS (
  SELECT video_id, count(*) AS decoded_frames FROM frame_features GROUP BY video_id
)
SELECT f.video_id, CAST(f.expected_frames AS BIGINT) AS expected_frames, coalesce(p.decoded_frames, 0) AS decoded_frames,
       CAST(greatest(f.expected_frames - coalesce(p.decoded_frames, 0), 0) AS BIGINT) AS missing_frames,
       coalesce(p.decoded_frames, 0) / f.expected_frames AS coverage
FROM files f LEFT JOIN present p ON p.video_id = f.video_id
