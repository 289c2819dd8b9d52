-- Settings of the two collections and how many offered frame vectors are refused.
SELECT 'transcript_chunks' AS collection, 384 AS dim, 'cosine' AS metric, false AS quantized, CAST(0 AS BIGINT) AS refused
UNION ALL
SELECT 'video_frames', 512, 'cosine', true, (SELECT count(*) FROM frame_features WHERE len(features) <> 512)
