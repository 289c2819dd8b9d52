-- Watch URL, local path and object-store URI of each stored video.
SELECT video_id,
       'https://video.example/watch?v=' || video_id AS watch_url,
       '/data/media/videos/' || video_id || '.' || ext AS local_path,
       's3://media-archive-example/videos/' || video_id || '.' || ext AS s3_uri
FROM video_store
