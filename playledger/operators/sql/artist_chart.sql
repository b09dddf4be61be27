-- over plays
SELECT a.name AS artist, count(*) AS scrobbles FROM plays p JOIN tracks t ON p.track_id = t.id JOIN artists a ON t.artist_id = a.id GROUP BY a.name ORDER BY scrobbles DESC, artist
