-- Engagement, reach and velocity percent ranks within upload month, and their mean.
WITH base AS (
  SELECT v.video_id, strftime(v.upload_date, '%Y-%m') AS upload_month,
         CASE WHEN v.view_count <> 0 THEN (v.like_count + v.comment_count) / v.view_count END AS engagement,
         CASE WHEN NOT coalesce(c.hidden_subscriber_count, false) AND c.subscriber_count > 0
              THEN v.view_count / c.subscriber_count END AS reach,
         CASE WHEN date_diff('day', v.upload_date, DATE '2024-02-01') > 0
              THEN v.view_count / date_diff('day', v.upload_date, DATE '2024-02-01') END AS velocity
  FROM video_store v LEFT JOIN channel_store c ON c.id = v.channel_id
  WHERE v.upload_date IS NOT NULL
), ranked AS (
  SELECT *,
    CASE WHEN engagement IS NOT NULL THEN percent_rank() OVER (PARTITION BY upload_month, engagement IS NULL ORDER BY engagement) END AS pe,
    CASE WHEN reach IS NOT NULL THEN percent_rank() OVER (PARTITION BY upload_month, reach IS NULL ORDER BY reach) END AS pr,
    CASE WHEN velocity IS NOT NULL THEN percent_rank() OVER (PARTITION BY upload_month, velocity IS NULL ORDER BY velocity) END AS pv
  FROM base
)
SELECT video_id, upload_month, engagement, reach, velocity,
       CASE WHEN pe IS NULL AND pr IS NULL AND pv IS NULL THEN NULL
            ELSE (coalesce(pe, 0) + coalesce(pr, 0) + coalesce(pv, 0))
                 / ((pe IS NOT NULL)::INT + (pr IS NOT NULL)::INT + (pv IS NOT NULL)::INT) END AS score
FROM ranked
