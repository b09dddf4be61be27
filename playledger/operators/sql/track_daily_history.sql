-- over plays
, d AS (SELECT p.track_id, p.listen_date AS day, t.name AS track, count(*) AS scrobbles FROM plays p JOIN tracks t ON p.track_id = t.id GROUP BY 1, 2, 3)
SELECT track_id, day, track, scrobbles, sum(scrobbles) OVER (PARTITION BY track_id ORDER BY day) AS accum_scrobbles FROM d
