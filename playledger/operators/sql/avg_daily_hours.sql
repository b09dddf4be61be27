-- over plays
SELECT avg(h) AS avg_time FROM (SELECT sum(t.duration_ms) / 3600000.0 AS h FROM plays p JOIN tracks t ON p.track_id = t.id GROUP BY p.listen_date)
