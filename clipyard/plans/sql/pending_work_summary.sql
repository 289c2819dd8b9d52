-- Per channel counts of stored videos waiting for transcripts and for frames.
WITH v AS (
  SELECT channel_id, frames_processed_at IS NULL AS no_f,
         NOT EXISTS (SELECT 1 FROM transcriptions t WHERE t.video_id = s.video_id) AS no_t
  FROM video_store s
)
SELECT channel_id, count(*) AS n_videos,
       count(*) FILTER (WHERE no_t) AS pending_transcripts,
       count(*) FILTER (WHERE no_f) AS pending_frames,
       count(*) FILTER (WHERE no_t AND no_f) AS pending_both,
       count(*) FILTER (WHERE NOT no_t AND NOT no_f) AS done_both
FROM v GROUP BY channel_id
