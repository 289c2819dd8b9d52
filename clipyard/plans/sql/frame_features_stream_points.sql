-- Frame points after streaming every frame row: the same state as one batch upsert.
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
SELECT point_id AS id, video_id, channel_id, "timestamp",
       list_transform(features, lambda x: CAST(CAST(x AS DOUBLE) / pn AS FLOAT)) AS vector
FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY frame_index DESC) AS rn FROM p) WHERE rn = 1
