-- Per channel engagement totals and exact median views, with channel attributes.
SELECT g.channel_id, c.title, c.subscriber_count, g.n_videos, g.total_views, g.total_likes, g.n_likes_hidden, g.median_views
FROM (
  SELECT channel_id, count(*) AS n_videos, CAST(sum(view_count) AS BIGINT) AS total_views,
         CAST(sum(like_count) AS BIGINT) AS total_likes,
         count(*) FILTER (WHERE like_count IS NULL) AS n_likes_hidden,
         CAST(quantile_cont(view_count, 0.5) AS DOUBLE) AS median_views
  FROM video_store GROUP BY channel_id
) g LEFT JOIN channel_store c ON c.id = g.channel_id
