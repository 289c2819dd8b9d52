-- Video table after upserting every landed document: latest fetch wins, markers kept.
WITH docs AS (
  SELECT id AS video_id, coalesce(title, '') AS title,
         CASE WHEN channel <> '' THEN channel WHEN uploader <> '' THEN uploader ELSE '' END AS channel,
         CASE WHEN channel_id <> '' THEN channel_id WHEN uploader_id <> '' THEN uploader_id ELSE '' END AS channel_id,
         CAST(coalesce(floor(duration), 0) AS INTEGER) AS duration_seconds,
         coalesce(view_count, 0) AS view_count, like_count, comment_count,
         CASE WHEN regexp_full_match(upload_date, '[0-9]{8}') THEN CAST(try_strptime(upload_date, '%Y%m%d') AS DATE)
              WHEN regexp_full_match(upload_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(upload_date, '%Y-%m-%d') AS DATE)
         END AS upload_date,
         coalesce(description, '') AS description, coalesce(tags, CAST([] AS VARCHAR[])) AS tags,
         coalesce(webpage_url, '') AS webpage_url, 'mp4' AS ext, fetched_at AS ingested_at, fetched_at
  FROM video_infos WHERE id IS NOT NULL
), w AS (
  SELECT d.*, coalesce(m.uri, s.storage_uri, '') AS storage_uri FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC) AS rn FROM docs) d
  LEFT JOIN (SELECT DISTINCT ON (video_id) video_id, uri FROM media_files WHERE ext = 'mp4') m ON m.video_id = d.video_id
  LEFT JOIN video_store s ON s.video_id = d.video_id
  WHERE d.rn = 1
)
SELECT coalesce(w.video_id, s.video_id) AS video_id,
       CASE WHEN w.video_id IS NOT NULL THEN w.title ELSE s.title END AS title,
       CASE WHEN w.video_id IS NOT NULL THEN w.channel ELSE s.channel END AS channel,
       CASE WHEN w.video_id IS NOT NULL THEN w.channel_id ELSE s.channel_id END AS channel_id,
       CASE WHEN w.video_id IS NOT NULL THEN w.duration_seconds ELSE s.duration_seconds END AS duration_seconds,
       CASE WHEN w.video_id IS NOT NULL THEN w.view_count ELSE s.view_count END AS view_count,
       CASE WHEN w.video_id IS NOT NULL THEN w.like_count ELSE s.like_count END AS like_count,
       CASE WHEN w.video_id IS NOT NULL THEN w.comment_count ELSE s.comment_count END AS comment_count,
       CASE WHEN w.video_id IS NOT NULL THEN w.upload_date ELSE s.upload_date END AS upload_date,
       CASE WHEN w.video_id IS NOT NULL THEN w.description ELSE s.description END AS description,
       CASE WHEN w.video_id IS NOT NULL THEN w.tags ELSE s.tags END AS tags,
       CASE WHEN w.video_id IS NOT NULL THEN w.webpage_url ELSE s.webpage_url END AS webpage_url,
       CASE WHEN w.video_id IS NOT NULL THEN w.ext ELSE s.ext END AS ext,
       CASE WHEN w.video_id IS NOT NULL THEN w.storage_uri ELSE s.storage_uri END AS storage_uri,
       CASE WHEN w.video_id IS NOT NULL THEN w.ingested_at ELSE s.ingested_at END AS ingested_at,
       s.frames_processed_at
FROM video_store s FULL OUTER JOIN w ON w.video_id = s.video_id
