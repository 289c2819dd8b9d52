-- Documents with fields that normalization has to default, with all reasons.
SELECT video_id, fetched_at, errors FROM (
  SELECT id AS video_id, fetched_at, list_sort(list_filter([
    CASE WHEN title IS NULL THEN 'missing_title' END,
    CASE WHEN description IS NULL THEN 'missing_description' END,
    CASE WHEN duration IS NULL THEN 'missing_duration' END,
    CASE WHEN view_count IS NULL THEN 'missing_view_count' END,
    CASE WHEN upload_date IS NULL OR upload_date = '' THEN 'missing_upload_date' END,
    CASE WHEN upload_date <> '' AND NOT (
           (regexp_full_match(upload_date, '[0-9]{8}') AND try_strptime(upload_date, '%Y%m%d') IS NOT NULL)
        OR (regexp_full_match(upload_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(upload_date, '%Y-%m-%d') IS NOT NULL))
         THEN 'bad_upload_date' END,
    CASE WHEN coalesce(channel, '') = '' AND coalesce(uploader, '') = '' THEN 'missing_channel' END,
    CASE WHEN coalesce(channel_id, '') = '' AND coalesce(uploader_id, '') = '' THEN 'missing_channel_id' END
  ], lambda x: x IS NOT NULL)) AS errors
  FROM video_infos)
WHERE len(errors) > 0
