-- over plays
SELECT p.id, p.ts_local, t.name AS track, a.name AS artist, t.album_name AS album, t.duration_ms / 60000.0 AS duration_min
FROM plays p JOIN tracks t ON p.track_id = t.id JOIN artists a ON t.artist_id = a.id
ORDER BY p.ts_utc DESC, p.track_id LIMIT 10
