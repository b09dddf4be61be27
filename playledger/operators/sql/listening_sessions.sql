-- over plays
, timed AS (
  SELECT *, ts_utc - lag(ts_utc) OVER (ORDER BY ts_utc, id) AS gap FROM plays WHERE ts_utc <> 0
), numbered AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 1800) OVER (ORDER BY ts_utc, id) AS session FROM timed
)
SELECT min(ts_local) AS session_start, max(ts_local) AS session_end, count(*) AS plays,
       count(DISTINCT track_id) AS tracks_played, sum(duration_ms) / 60000.0 AS minutes
FROM numbered LEFT JOIN tracks t ON t.id = track_id
GROUP BY session
