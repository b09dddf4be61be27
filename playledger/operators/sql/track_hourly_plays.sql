-- over plays
SELECT p.track_id, p.listen_hour AS hour, count(*) AS plays FROM plays p JOIN tracks t ON p.track_id = t.id GROUP BY 1, 2
