-- Greedy 200-word chunks of the latest transcript per video (recursive walk over segments).
WITH RECURSIVE latest AS (
  SELECT video_id, segments FROM (
    SELECT video_id, segments, row_number() OVER (PARTITION BY video_id ORDER BY transcribed_at DESC) AS rn
    FROM transcriptions) WHERE rn = 1
), seg AS (
  SELECT video_id, generate_subscripts(segments, 1) - 1 AS pos, unnest(segments) AS s FROM latest
), w AS (
  SELECT video_id, pos, s,
         len(regexp_extract_all(coalesce(s.text, ''), '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+')) AS nw
  FROM seg
), walk(video_id, pos, run, chunk_no) AS (
  SELECT video_id, pos, nw, 0 FROM w WHERE pos = 0
  UNION ALL
  SELECT w.video_id, w.pos,
         CASE WHEN walk.run + w.nw > 200 THEN w.nw ELSE walk.run + w.nw END,
         CASE WHEN walk.run + w.nw > 200 THEN walk.chunk_no + 1 ELSE walk.chunk_no END
  FROM walk JOIN w ON w.video_id = walk.video_id AND w.pos = walk.pos + 1
), chunks AS (
  SELECT walk.video_id, walk.chunk_no,
         string_agg(regexp_replace(coalesce(w.s.text, ''),
           '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+$',
           '', 'g'), ' ' ORDER BY w.pos) AS text,
         arg_min(w.s.start, w.pos) AS start_time,
         arg_max(w.s."end", w.pos) AS end_time,
         list(w.s.id ORDER BY w.pos) AS segment_ids,
         CAST(sum(w.nw) AS INTEGER) AS n_words
  FROM walk JOIN w ON w.video_id = walk.video_id AND w.pos = walk.pos
  GROUP BY walk.video_id, walk.chunk_no
), h AS (
  SELECT *, sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(video_id || ':' || CAST(start_time AS VARCHAR))) AS d
  FROM chunks
)
SELECT video_id, CAST(chunk_no AS INTEGER) AS chunk_no,
       substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-5' || substr(d, 14, 3) || '-'
       || substr('89ab', ((strpos('0123456789abcdef', substr(d, 17, 1)) - 1) % 4) + 1, 1)
       || substr(d, 18, 3) || '-' || substr(d, 21, 12) AS id,
       text, start_time, end_time, segment_ids, n_words
FROM h
