-- Published times and upload dates parsed from their source text.
SELECT 'upload_date' AS kind, id AS ref, fetched_at AS seen_at, upload_date AS raw,
       CAST(CASE WHEN regexp_full_match(upload_date, '[0-9]{8}') THEN CAST(try_strptime(upload_date, '%Y%m%d') AS DATE)
                 WHEN regexp_full_match(upload_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(upload_date, '%Y-%m-%d') AS DATE)
            END AS TIMESTAMP) AT TIME ZONE 'UTC' AS parsed
FROM video_infos
UNION ALL
SELECT 'published_at', handle, fetched_at, items[1].snippet.publishedAt,
       CASE WHEN regexp_full_match(items[1].snippet.publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
            THEN try_cast(replace(items[1].snippet.publishedAt, 'Z', '+00:00') AS TIMESTAMPTZ) END
FROM channel_responses WHERE len(items) > 0
