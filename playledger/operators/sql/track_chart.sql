-- over plays
SELECT t.name AS track, count(*) AS scrobbles FROM plays p JOIN tracks t ON p.track_id = t.id GROUP BY t.name ORDER BY scrobbles DESC, track
