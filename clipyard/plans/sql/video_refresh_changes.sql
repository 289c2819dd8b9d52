-- Fields of stored videos that differ from the normalized latest fetched document.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM video_infos) WHERE rn = 1
), n AS (
  SELECT id AS video_id, coalesce(title, '') AS title,
         CASE WHEN channel <> '' THEN channel WHEN uploader <> '' THEN uploader ELSE '' END AS channel,
         CASE WHEN channel_id <> '' THEN channel_id WHEN uploader_id <> '' THEN uploader_id ELSE '' END AS channel_id,
         CAST(coalesce(floor(duration), 0) AS INTEGER) AS duration_seconds,
         coalesce(view_count, 0) AS view_count, like_count, comment_count,
         CASE WHEN regexp_full_match(upload_date, '[0-9]{8}') THEN CAST(try_strptime(upload_date, '%Y%m%d') AS DATE)
              WHEN regexp_full_match(upload_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(upload_date, '%Y-%m-%d') AS DATE)
         END AS upload_date,
         coalesce(description, '') AS description, coalesce(tags, CAST([] AS VARCHAR[])) AS tags,
         coalesce(webpage_url, '') AS webpage_url
  FROM latest
)
SELECT s.video_id, list_sort(list_filter([
    CASE WHEN s.title IS DISTINCT FROM n.title THEN 'title' END,
    CASE WHEN s.channel IS DISTINCT FROM n.channel THEN 'channel' END,
    CASE WHEN s.channel_id IS DISTINCT FROM n.channel_id THEN 'channel_id' END,
    CASE WHEN s.duration_seconds IS DISTINCT FROM n.duration_seconds THEN 'duration_seconds' END,
    CASE WHEN s.view_count IS DISTINCT FROM n.view_count THEN 'view_count' END,
    CASE WHEN s.like_count IS DISTINCT FROM n.like_count THEN 'like_count' END,
    CASE WHEN s.comment_count IS DISTINCT FROM n.comment_count THEN 'comment_count' END,
    CASE WHEN s.upload_date IS DISTINCT FROM n.upload_date THEN 'upload_date' END,
    CASE WHEN s.description IS DISTINCT FROM n.description THEN 'description' END,
    CASE WHEN s.tags IS DISTINCT FROM n.tags THEN 'tags' END,
    CASE WHEN s.webpage_url IS DISTINCT FROM n.webpage_url THEN 'webpage_url' END
  ], lambda x: x IS NOT NULL)) AS changed,
  n.view_count - s.view_count AS view_delta
FROM video_store s JOIN n ON n.video_id = s.video_id
