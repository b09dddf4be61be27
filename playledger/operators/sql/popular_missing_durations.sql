-- over plays
SELECT t.id, t.name AS track, a.name AS artist, count(*) AS scrobbles
FROM plays p JOIN tracks t ON p.track_id = t.id JOIN artists a ON t.artist_id = a.id
WHERE t.duration_ms = 0 GROUP BY t.id, t.name, a.name HAVING count(*) > 50 ORDER BY scrobbles DESC, t.id
