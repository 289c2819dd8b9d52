WITH gaps AS (
  SELECT channel_id, upload_date,
         upload_date - lag(upload_date) OVER (PARTITION BY channel_id ORDER BY upload_date) AS gap
  FROM video_store WHERE upload_date IS NOT NULL
)
SELECT channel_id, count(*) AS n_uploads, median(gap)::DOUBLE AS median_gap_days,
       count(*) FILTER (upload_date BETWEEN DATE '2024-01-02' AND DATE '2024-01-31') / count(*) AS recent_share
FROM gaps GROUP BY channel_id
