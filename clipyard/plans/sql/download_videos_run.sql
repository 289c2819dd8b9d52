-- Video table after a whole ingest run: upserted channels, stale channels routed, routed videos written.
WITH r AS (
  SELECT handle, seq, fetched_at, items,
         CASE WHEN items IS NULL OR len(items) = 0 THEN NULL ELSE items[1] END AS it
  FROM channel_responses
), f AS (
  SELECT handle, seq, fetched_at, items,
         it.id AS id, it.snippet.title AS title, it.snippet.description AS description,
         it.snippet.customUrl AS custom_url, it.snippet.publishedAt AS published_raw,
         it.snippet.thumbnails."default".url AS thumbnail_url,
         it.statistics.viewCount AS view_raw, it.statistics.subscriberCount AS sub_raw,
         it.statistics.hiddenSubscriberCount AS hidden_subscriber_count,
         it.statistics.videoCount AS videos_raw, it.contentDetails.relatedPlaylists.uploads AS uploads_playlist_id
  FROM r
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(published_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
         THEN try_cast(replace(published_raw, 'Z', '+00:00') AS TIMESTAMPTZ) END AS published_at,
    CASE WHEN regexp_full_match(view_raw, '[0-9]+') THEN try_cast(view_raw AS BIGINT) END AS view_count,
    CASE WHEN regexp_full_match(sub_raw, '[0-9]+') THEN try_cast(sub_raw AS BIGINT) END AS subscriber_count,
    CASE WHEN regexp_full_match(videos_raw, '[0-9]+') THEN try_cast(videos_raw AS INTEGER) END AS video_count
  FROM f
), e AS (
  SELECT *, CASE WHEN items IS NULL OR len(items) = 0 THEN ['no_items'] ELSE list_sort(list_distinct(list_filter([
    CASE WHEN id IS NULL THEN 'missing_id' END,
    CASE WHEN title IS NULL THEN 'missing_title' END,
    CASE WHEN description IS NULL THEN 'missing_description' END,
    CASE WHEN custom_url IS NULL THEN 'missing_custom_url' END,
    CASE WHEN published_raw IS NULL THEN 'missing_published_at' END,
    CASE WHEN thumbnail_url IS NULL THEN 'missing_thumbnail_url' END,
    CASE WHEN view_raw IS NULL THEN 'missing_view_count' END,
    CASE WHEN sub_raw IS NULL THEN 'missing_subscriber_count' END,
    CASE WHEN hidden_subscriber_count IS NULL THEN 'missing_hidden_subscriber_count' END,
    CASE WHEN videos_raw IS NULL THEN 'missing_video_count' END,
    CASE WHEN uploads_playlist_id IS NULL THEN 'missing_uploads_playlist_id' END,
    CASE WHEN published_raw IS NOT NULL AND published_at IS NULL THEN 'bad_published_at' END,
    CASE WHEN view_raw IS NOT NULL AND view_count IS NULL THEN 'bad_view_count' END,
    CASE WHEN sub_raw IS NOT NULL AND subscriber_count IS NULL THEN 'bad_subscriber_count' END,
    CASE WHEN videos_raw IS NOT NULL AND video_count IS NULL THEN 'bad_video_count' END
  ], lambda x: x IS NOT NULL))) END AS errors
  FROM t
), valid AS (
  SELECT id, handle, seq, title, description, custom_url, published_at, thumbnail_url, view_count,
         subscriber_count, hidden_subscriber_count, video_count, uploads_playlist_id, fetched_at AS ingested_at
  FROM e WHERE len(errors) = 0
)
, cw AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, seq ASC) AS rn FROM valid) WHERE rn = 1
)
, channels AS (
SELECT coalesce(cw.id, s.id) AS id,
       CASE WHEN cw.id IS NOT NULL THEN cw.handle ELSE s.handle END AS handle,
       CASE WHEN cw.id IS NOT NULL THEN cw.title ELSE s.title END AS title,
       CASE WHEN cw.id IS NOT NULL THEN cw.description ELSE s.description END AS description,
       CASE WHEN cw.id IS NOT NULL THEN cw.custom_url ELSE s.custom_url END AS custom_url,
       CASE WHEN cw.id IS NOT NULL THEN cw.published_at ELSE s.published_at END AS published_at,
       CASE WHEN cw.id IS NOT NULL THEN cw.thumbnail_url ELSE s.thumbnail_url END AS thumbnail_url,
       CASE WHEN cw.id IS NOT NULL THEN cw.view_count ELSE s.view_count END AS view_count,
       CASE WHEN cw.id IS NOT NULL THEN cw.subscriber_count ELSE s.subscriber_count END AS subscriber_count,
       CASE WHEN cw.id IS NOT NULL THEN cw.hidden_subscriber_count ELSE s.hidden_subscriber_count END AS hidden_subscriber_count,
       CASE WHEN cw.id IS NOT NULL THEN cw.video_count ELSE s.video_count END AS video_count,
       CASE WHEN cw.id IS NOT NULL THEN cw.uploads_playlist_id ELSE s.uploads_playlist_id END AS uploads_playlist_id,
       CASE WHEN cw.id IS NOT NULL THEN cw.ingested_at ELSE s.ingested_at END AS ingested_at,
       s.videos_last_processed
FROM channel_store s FULL OUTER JOIN cw ON cw.id = s.id
)
, latest AS (
  SELECT playlist_id, max(fetched_at) AS fetched_at FROM playlist_pages GROUP BY playlist_id
), pages AS (
  SELECT DISTINCT ON (p.playlist_id, p.page_no) p.playlist_id, p.page_no, p.items
  FROM playlist_pages p JOIN latest l ON p.playlist_id = l.playlist_id AND p.fetched_at = l.fetched_at
), counted AS (
  SELECT playlist_id, page_no, items,
         coalesce(sum(len(items)) OVER (PARTITION BY playlist_id ORDER BY page_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS items_before
  FROM pages
), items AS (
  SELECT playlist_id, page_no, items_before, generate_subscripts(items, 1) AS n, unnest(items) AS item FROM counted
), listed AS (
  SELECT playlist_id, page_no, items_before, CAST(n - 1 AS INTEGER) AS item_pos,
         CAST(items_before + n AS INTEGER) AS position,
         item.snippet.title AS title, item.contentDetails.videoId AS video_id
  FROM items
)
, stale AS (
  SELECT id AS channel_id, uploads_playlist_id FROM channels
  WHERE videos_last_processed IS NULL
     OR videos_last_processed < TIMESTAMPTZ '2024-02-01 00:00:00+00' - INTERVAL 7 DAY
), cands AS (
  SELECT DISTINCT s.channel_id, l.video_id
  FROM listed l JOIN stale s ON l.playlist_id = s.uploads_playlist_id
  WHERE l.items_before < 5 AND l.video_id IS NOT NULL
), done AS (
  SELECT DISTINCT webpage_url FROM video_store
  WHERE frames_processed_at IS NOT NULL AND video_id IN (SELECT video_id FROM transcriptions)
), info AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
                 FROM video_infos WHERE id IS NOT NULL) WHERE rn = 1
), routes AS (
  SELECT c.video_id,
         CASE WHEN 'https://video.example/watch?v=' || c.video_id IN (SELECT webpage_url FROM done) THEN 'refresh_metadata'
              WHEN coalesce(i.duration, 0) > 120 THEN 'skip_too_long'
              WHEN c.video_id IN (SELECT video_id FROM media_files WHERE ext = 'mp4') THEN 'reuse_media'
              ELSE 'fetch_media' END AS action
  FROM cands c LEFT JOIN info i ON i.id = c.video_id
), w AS (
  SELECT i.id AS video_id, coalesce(i.title, '') AS title,
         CASE WHEN i.channel <> '' THEN i.channel WHEN i.uploader <> '' THEN i.uploader ELSE '' END AS channel,
         CASE WHEN i.channel_id <> '' THEN i.channel_id WHEN i.uploader_id <> '' THEN i.uploader_id ELSE '' END AS channel_id,
         CAST(coalesce(floor(i.duration), 0) AS INTEGER) AS duration_seconds,
         coalesce(i.view_count, 0) AS view_count, i.like_count, i.comment_count,
         CASE WHEN regexp_full_match(i.upload_date, '[0-9]{8}') THEN CAST(try_strptime(i.upload_date, '%Y%m%d') AS DATE)
              WHEN regexp_full_match(i.upload_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(i.upload_date, '%Y-%m-%d') AS DATE)
         END AS upload_date,
         coalesce(i.description, '') AS description, coalesce(i.tags, CAST([] AS VARCHAR[])) AS tags,
         coalesce(i.webpage_url, '') AS webpage_url, 'mp4' AS ext,
         coalesce(m.uri, s.storage_uri, '') AS storage_uri, i.fetched_at AS ingested_at
  FROM info i
  JOIN (SELECT DISTINCT video_id FROM routes WHERE action <> 'skip_too_long') r ON r.video_id = i.id
  LEFT JOIN (SELECT DISTINCT ON (video_id) video_id, uri FROM media_files WHERE ext = 'mp4') m ON m.video_id = i.id
  LEFT JOIN video_store s ON s.video_id = i.id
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
