-- Channels whose best frame matches each frame search request most, with that video's virality.
WITH fv AS (
  SELECT f.video_id, f.frame_index, f."timestamp", f.features, v.channel_id,
         sqrt(list_sum(list_transform(f.features, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS pn,
         sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(f.video_id || ':' || CAST(f."timestamp" AS VARCHAR))) AS d
  FROM frame_features f
  LEFT JOIN (SELECT DISTINCT ON (video_id) video_id, channel_id FROM video_store) v ON v.video_id = f.video_id
  WHERE len(f.features) = 512
), p AS (
  SELECT *, substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-5' || substr(d, 14, 3) || '-'
       || substr('89ab', ((strpos('0123456789abcdef', substr(d, 17, 1)) - 1) % 4) + 1, 1)
       || substr(d, 18, 3) || '-' || substr(d, 21, 12) AS point_id FROM fv WHERE pn > 0
)
, r AS (
  SELECT request_id, k, channel_id, list_transform(query_vector, lambda x: CAST(x AS DOUBLE)) AS q,
         sqrt(list_sum(list_transform(query_vector, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS qn
  FROM search_requests WHERE collection = 'video_frames' AND len(query_vector) = 512
), s AS (
  SELECT r.request_id, r.k, p.point_id, p.video_id, p.channel_id,
         list_dot_product(r.q, list_transform(p.features, lambda x: CAST(x AS DOUBLE))) / (r.qn * p.pn) AS score
  FROM r JOIN p ON r.channel_id IS NULL OR r.channel_id = p.channel_id
  WHERE r.qn > 0 AND p.channel_id IS NOT NULL
), matches AS (
  SELECT request_id, k, channel_id, score, video_id FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, channel_id ORDER BY score DESC, point_id) AS n FROM s)
  WHERE n = 1
), virality AS (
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
)
SELECT m.request_id, CAST(m.rank AS INTEGER) AS rank, m.channel_id, m.score AS match, m.video_id AS best_video_id,
       virality.score AS virality, CASE WHEN NOT c.hidden_subscriber_count THEN c.subscriber_count END AS subscriber_count
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, channel_id) AS rank FROM matches) m
LEFT JOIN virality ON virality.video_id = m.video_id
LEFT JOIN channel_store c ON c.id = m.channel_id
WHERE m.rank <= m.k
