-- over plays
SELECT sum(t.duration_ms) / 60000.0 AS total_time FROM plays p JOIN tracks t ON p.track_id = t.id
