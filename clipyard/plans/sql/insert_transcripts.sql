-- Transcript rows inserted into an empty table: the first result of each stored video.
WITH firsts AS (
  SELECT * FROM (
    SELECT t.*, row_number() OVER (PARTITION BY t.video_id ORDER BY t.transcribed_at) AS rn
    FROM transcriptions t WHERE t.video_id IN (SELECT video_id FROM video_store))
  WHERE rn = 1
)
SELECT video_id, text AS full_text, language, segments, model_name, transcribed_at FROM firsts
