-- Change of each channel's counts between its first and latest valid fetch.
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
, d AS (SELECT DISTINCT * FROM valid)
SELECT id, count(DISTINCT ingested_at) AS n_fetches, min(ingested_at) AS first_fetched_at, max(ingested_at) AS latest_fetched_at,
       arg_max(view_count, (ingested_at, seq)) - arg_min(view_count, (ingested_at, seq)) AS view_delta,
       arg_max(subscriber_count, (ingested_at, seq)) - arg_min(subscriber_count, (ingested_at, seq)) AS subscriber_delta,
       CAST(arg_max(video_count, (ingested_at, seq)) - arg_min(video_count, (ingested_at, seq)) AS BIGINT) AS video_delta
FROM d GROUP BY id
