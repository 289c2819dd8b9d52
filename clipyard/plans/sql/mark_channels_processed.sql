-- Channel table with every stale channel stamped processed at 2024-02-01.
SELECT id,
       CASE WHEN videos_last_processed IS NULL
              OR videos_last_processed < TIMESTAMPTZ '2024-02-01 00:00:00+00' - INTERVAL 7 DAY
            THEN TIMESTAMPTZ '2024-02-01 00:00:00+00' ELSE videos_last_processed END AS videos_last_processed
FROM channel_store
