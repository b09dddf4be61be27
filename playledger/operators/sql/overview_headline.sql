-- over plays
, j AS (SELECT p.*, t.name AS track, t.album_name AS album, t.duration_ms, t.artist_id FROM plays p JOIN tracks t ON p.track_id = t.id),
ja AS (SELECT j.*, a.name AS artist FROM j JOIN artists a ON j.artist_id = a.id)
SELECT (SELECT count(*) FROM plays) AS total_scrobbles,
       (SELECT count(DISTINCT id) FROM artists) AS catalog_artists,
       (SELECT count(DISTINCT artist_id) FROM ja) AS active_artists,
       (SELECT sum(duration_ms) / 60000.0 FROM j) AS total_minutes,
       (SELECT artist FROM ja GROUP BY artist ORDER BY count(*) DESC, artist LIMIT 1) AS top_artist,
       (SELECT album FROM j WHERE album IS NOT NULL GROUP BY album ORDER BY count(*) DESC, album LIMIT 1) AS top_album,
       (SELECT track FROM j GROUP BY track ORDER BY count(*) DESC, track LIMIT 1) AS top_track,
       (SELECT avg(c) FROM (SELECT count(*) c FROM plays GROUP BY listen_date)) AS avg_daily_plays,
       (SELECT listen_date FROM plays GROUP BY listen_date ORDER BY count(*) DESC, listen_date LIMIT 1) AS peak_day,
       (SELECT count(*) FROM plays GROUP BY listen_date ORDER BY count(*) DESC, listen_date LIMIT 1) AS peak_day_scrobbles
