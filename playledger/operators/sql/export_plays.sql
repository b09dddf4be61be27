WITH ep AS (
  SELECT regexp_replace(master_metadata_album_artist_name, '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g') AS artist,
         regexp_replace(master_metadata_track_name, '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g') AS track,
         nullif(regexp_replace(master_metadata_album_album_name, '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g'), '') AS album,
         CAST(epoch(try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ')) AS BIGINT) AS "timestamp",
         ms_played, skipped, false AS is_loved
  FROM listening_export
), export_plays AS (
  SELECT * FROM ep WHERE artist <> '' AND track <> '' AND "timestamp" IS NOT NULL
)
SELECT * FROM export_plays
