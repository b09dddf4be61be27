WITH artist_keys AS (SELECT DISTINCT id, min(id) OVER (PARTITION BY name) AS keep FROM artists),
track_refs AS (SELECT t.id, t.name, a.keep AS artist FROM tracks t LEFT JOIN artist_keys a ON t.artist_id = a.id),
track_keys AS (SELECT DISTINCT id, CASE WHEN artist IS NOT NULL THEN min(id) OVER (PARTITION BY artist, name) END AS keep
               FROM track_refs),
play_refs AS (SELECT s.id, s."timestamp" AS ts, t.keep AS track FROM scrobbles s LEFT JOIN track_keys t ON s.track_id = t.id),
play_keys AS (SELECT DISTINCT id, CASE WHEN track IS NOT NULL AND ts IS NOT NULL THEN min(id) OVER (PARTITION BY track, ts) END AS keep
              FROM play_refs),
fates AS (SELECT 'artists' AS table_name, * FROM artist_keys UNION ALL SELECT 'tracks', * FROM track_keys
          UNION ALL SELECT 'scrobbles', * FROM play_keys)
SELECT table_name, id, CASE WHEN keep IS NULL THEN 'rejected' ELSE 'merged' END AS reason, keep AS merged_into
FROM fates WHERE keep IS DISTINCT FROM id
