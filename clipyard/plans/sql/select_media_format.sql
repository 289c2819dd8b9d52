-- Download format of each video's latest fetch by the three-tier preference.
WITH latest AS (
  SELECT id, formats FROM (
    SELECT id, formats, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM video_infos)
  WHERE rn = 1
), f AS (
  SELECT id, unnest(formats, recursive := true) FROM latest
), tagged AS (
  SELECT id, format_id, height, tbr, unnest([
    CASE WHEN vcodec <> 'none' AND acodec = 'none' AND ext = 'mp4' AND starts_with(vcodec, 'avc1') AND height <= 720 THEN 'v' END,
    CASE WHEN vcodec = 'none' AND acodec <> 'none' AND ext = 'm4a' THEN 'a' END,
    CASE WHEN vcodec <> 'none' AND acodec <> 'none' AND ext = 'mp4' AND height <= 720 THEN 'm' END,
    CASE WHEN vcodec <> 'none' AND acodec <> 'none' THEN 'x' END]) AS cat
  FROM f
), best AS (
  SELECT id, cat, format_id FROM (
    SELECT id, cat, format_id,
           row_number() OVER (PARTITION BY id, cat ORDER BY height DESC NULLS LAST, tbr DESC NULLS LAST, format_id DESC NULLS LAST) AS rn
    FROM tagged WHERE cat IS NOT NULL)
  WHERE rn = 1
)
SELECT l.id AS video_id,
       CAST(CASE WHEN v.id IS NOT NULL AND a.id IS NOT NULL THEN 1 WHEN m.id IS NOT NULL THEN 2 WHEN x.id IS NOT NULL THEN 3 END AS INTEGER) AS tier,
       CASE WHEN v.id IS NOT NULL AND a.id IS NOT NULL THEN v.format_id || '+' || a.format_id
            WHEN m.id IS NOT NULL THEN m.format_id WHEN x.id IS NOT NULL THEN x.format_id END AS format_id
FROM latest l
LEFT JOIN best v ON v.id = l.id AND v.cat = 'v'
LEFT JOIN best a ON a.id = l.id AND a.cat = 'a'
LEFT JOIN best m ON m.id = l.id AND m.cat = 'm'
LEFT JOIN best x ON x.id = l.id AND x.cat = 'x'
