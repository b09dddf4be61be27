-- over plays
SELECT p.listen_date AS day, sum(t.duration_ms) / 3600000.0 AS total_listen_time_hrs FROM plays p JOIN tracks t ON p.track_id = t.id GROUP BY p.listen_date
