-- Word count and stripped text of every segment of every transcription row.
WITH seg AS (
  SELECT video_id, transcribed_at, generate_subscripts(segments, 1) - 1 AS position, unnest(segments) AS s
  FROM transcriptions
)
SELECT video_id, transcribed_at, CAST(position AS INTEGER) AS position,
       CAST(len(regexp_extract_all(coalesce(s.text, ''), '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+')) AS INTEGER) AS n_words,
       regexp_replace(coalesce(s.text, ''), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+$', '', 'g') AS stripped
FROM seg
