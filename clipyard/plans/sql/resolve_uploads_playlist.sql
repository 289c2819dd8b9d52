-- Uploads playlist of each listed handle, matched case-insensitively after trimming and adding '@'.
WITH req AS (
  SELECT seq, channel_handle,
         lower(CASE WHEN starts_with(h, '@') THEN h ELSE '@' || h END) AS k
  FROM (SELECT seq, channel_handle,
               regexp_replace(channel_handle, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+$', '', 'g') AS h
        FROM channel_handles WHERE channel_handle <> '')
), store AS (
  SELECT k, min(id) AS channel_id, arg_min(uploads_playlist_id, id) AS uploads_playlist_id FROM (
    SELECT id, uploads_playlist_id,
           lower(CASE WHEN starts_with(h, '@') THEN h ELSE '@' || h END) AS k
    FROM (SELECT id, uploads_playlist_id,
                 regexp_replace(handle, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+$', '', 'g') AS h
          FROM channel_store)) GROUP BY k
)
SELECT r.seq, r.channel_handle, s.channel_id, s.uploads_playlist_id
FROM req r LEFT JOIN store s ON s.k = r.k
