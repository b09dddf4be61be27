-- over plays
SELECT t.album_name AS album, count(*) AS scrobbles FROM plays p JOIN tracks t ON p.track_id = t.id WHERE t.album_name IS NOT NULL GROUP BY t.album_name ORDER BY scrobbles DESC, album
