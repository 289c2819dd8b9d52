-- Video rows of every landed document with the ingest fallbacks.
SELECT id AS video_id, coalesce(title, '') AS title,
       CASE WHEN channel <> '' THEN channel WHEN uploader <> '' THEN uploader ELSE '' END AS channel,
       CASE WHEN channel_id <> '' THEN channel_id WHEN uploader_id <> '' THEN uploader_id ELSE '' END AS channel_id,
       CAST(coalesce(floor(duration), 0) AS INTEGER) AS duration_seconds,
       coalesce(view_count, 0) AS view_count, like_count, comment_count,
       CASE WHEN regexp_full_match(upload_date, '[0-9]{8}') THEN CAST(try_strptime(upload_date, '%Y%m%d') AS DATE)
            WHEN regexp_full_match(upload_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(upload_date, '%Y-%m-%d') AS DATE)
       END AS upload_date,
       coalesce(description, '') AS description, coalesce(tags, CAST([] AS VARCHAR[])) AS tags,
       coalesce(webpage_url, '') AS webpage_url, 'mp4' AS ext, '' AS storage_uri, fetched_at AS ingested_at
FROM video_infos
