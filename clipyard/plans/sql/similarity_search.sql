-- Exact cosine top-k frame points of every frame search request, ties by point id.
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
  SELECT r.request_id, r.k, p.point_id, p.video_id, p."timestamp",
         list_dot_product(r.q, list_transform(p.features, lambda x: CAST(x AS DOUBLE))) / (r.qn * p.pn) AS score
  FROM r JOIN p ON r.channel_id IS NULL OR r.channel_id = p.channel_id
  WHERE r.qn > 0
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, point_id, video_id, "timestamp", score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, point_id) AS rank FROM s)
WHERE rank <= k
