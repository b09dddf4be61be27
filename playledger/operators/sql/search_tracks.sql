-- over plays
, cat AS (
SELECT t.id AS track_id, t.name AS track, a.name AS artist, t.album_name AS album, coalesce(c.n, 0) AS scrobbles
FROM tracks t JOIN artists a ON t.artist_id = a.id LEFT JOIN (SELECT track_id, count(*) AS n FROM plays GROUP BY track_id) c ON c.track_id = t.id)
SELECT * FROM cat WHERE track ILIKE '%harbor%' OR artist ILIKE '%harbor%' OR album ILIKE '%harbor%'
ORDER BY scrobbles DESC, track_id LIMIT 10
