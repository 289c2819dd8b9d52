-- Shape of the three registered tables; the transcript table is new and empty.
SELECT 'channels' AS table_name, 14 AS n_columns, (SELECT count(*) FROM channel_store) AS n_rows
UNION ALL SELECT 'video_metadata', 16, (SELECT count(*) FROM video_store)
UNION ALL SELECT 'transcripts', 6, 0
