-- One row per item of each playlist's latest fetch, positions across pages.
WITH latest AS (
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
SELECT playlist_id, page_no, item_pos, position, title, video_id,
       'https://video.example/watch?v=' || video_id AS url
FROM listed
