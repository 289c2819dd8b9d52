-- Chunks of ten list positions assembled from the long segment table of the latest transcripts.
WITH latest AS (
  SELECT video_id, segments FROM (
    SELECT video_id, segments, row_number() OVER (PARTITION BY video_id ORDER BY transcribed_at DESC) AS rn
    FROM transcriptions) WHERE rn = 1
), seg AS (
  SELECT video_id, generate_subscripts(segments, 1) - 1 AS position, unnest(segments) AS s FROM latest
)
SELECT video_id, CAST(position // 10 AS INTEGER) AS chunk_no,
       string_agg(regexp_replace(coalesce(s.text, ''), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+$', '', 'g'), ' ' ORDER BY position) AS text,
       arg_min(s.start, position) AS start_time,
       arg_max(s."end", position) AS end_time,
       list(s.id ORDER BY position) AS segment_ids,
       CAST(count(*) AS INTEGER) AS n_segments
FROM seg GROUP BY video_id, position // 10
