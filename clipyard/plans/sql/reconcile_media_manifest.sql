-- Disagreements between stored video rows and the media manifest.
SELECT DISTINCT * FROM (
  SELECT video_id, storage_uri AS uri, 'missing_file' AS kind FROM video_store
  WHERE storage_uri <> '' AND storage_uri NOT IN (SELECT uri FROM media_files)
  UNION ALL
  SELECT v.video_id, m.uri, 'uri_mismatch' FROM video_store v JOIN media_files m ON m.video_id = v.video_id AND m.ext = 'mp4'
  WHERE v.storage_uri = ''
  UNION ALL
  SELECT video_id, uri, 'orphan_file' FROM media_files WHERE video_id NOT IN (SELECT video_id FROM video_store)
  UNION ALL
  SELECT video_id, uri, 'empty_file' FROM media_files WHERE length = 0
)
