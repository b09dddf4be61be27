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
, lp AS (
  SELECT track_id, "timestamp" AS ts_utc FROM scrobbles
  WHERE track_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY track_id, "timestamp"
), stored AS (
  SELECT a.name AS artist, t.name AS track, count(*) AS stored_count
  FROM lp JOIN tracks t ON lp.track_id = t.id JOIN artists a ON t.artist_id = a.id
  WHERE ts_utc >= epoch(TIMESTAMP '2024-01-01') AND ts_utc < epoch(TIMESTAMP '2026-01-01') GROUP BY 1, 2
), exported AS (
  SELECT artist, track, count(*) AS export_count FROM export_plays
  WHERE "timestamp" >= epoch(TIMESTAMP '2024-01-01') AND "timestamp" < epoch(TIMESTAMP '2026-01-01') GROUP BY 1, 2
)
SELECT coalesce(e.artist, s.artist) AS artist, coalesce(e.track, s.track) AS track,
       coalesce(e.export_count, 0) AS export_count, coalesce(s.stored_count, 0) AS stored_count
FROM exported e FULL OUTER JOIN stored s ON e.artist = s.artist AND e.track = s.track
