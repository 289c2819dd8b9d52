-- Segments of the latest transcript of each video, keyed by list position.
WITH latest AS (
  SELECT video_id, segments FROM (
    SELECT video_id, segments, row_number() OVER (PARTITION BY video_id ORDER BY transcribed_at DESC) AS rn
    FROM transcriptions) WHERE rn = 1
), seg AS (
  SELECT video_id, generate_subscripts(segments, 1) - 1 AS position, unnest(segments) AS s FROM latest
)
SELECT video_id, CAST(position AS INTEGER) AS position, s.id AS segment_id, s.start AS start, s."end" AS "end", s.text AS text
FROM seg
