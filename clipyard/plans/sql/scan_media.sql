-- The media manifest with storage kind and empty flag.
SELECT video_id, ext, uri, length,
       CASE WHEN starts_with(uri, 's3://') THEN 's3' ELSE 'local' END AS storage,
       length = 0 AS empty
FROM media_files
