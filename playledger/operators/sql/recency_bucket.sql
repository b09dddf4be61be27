-- over plays
, pt AS (
  SELECT track_id, count(*) AS scrobbles, min(ts_local) AS first_scrobble, max(ts_local) AS last_scrobble,
    count(*) FILTER (WHERE ts_local >= TIMESTAMP '2026-10-01 04:00:00' - INTERVAL 7 DAY) AS scrobbles_last_week,
    count(*) FILTER (WHERE ts_local >= TIMESTAMP '2026-10-01 04:00:00' - INTERVAL 1 MONTH) AS scrobbles_last_month,
    count(*) FILTER (WHERE ts_local >= TIMESTAMP '2026-10-01 04:00:00' - INTERVAL 3 MONTH) AS scrobbles_last_quarter,
    count(*) FILTER (WHERE ts_local >= TIMESTAMP '2026-10-01 04:00:00' - INTERVAL 6 MONTH) AS scrobbles_last_half_year,
    count(*) FILTER (WHERE ts_local >= TIMESTAMP '2026-10-01 04:00:00' - INTERVAL 12 MONTH) AS scrobbles_last_year
  FROM plays GROUP BY track_id
), td AS (
SELECT t.id, t.name, a.name AS artist, t.album_name AS album, t.global_playcount,
       t.duration_ms / 86400000.0 AS duration,
       CASE WHEN t.global_playcount IS NULL OR t.global_playcount = 0 THEN NULL ELSE pt.scrobbles / t.global_playcount END AS pct_global_plays,
       pt.scrobbles, pt.first_scrobble, pt.last_scrobble, scrobbles_last_week, scrobbles_last_month,
       scrobbles_last_quarter, scrobbles_last_half_year, scrobbles_last_year
FROM pt JOIN tracks t ON pt.track_id = t.id JOIN artists a ON t.artist_id = a.id)
SELECT id,
  CASE WHEN scrobbles_last_week > 0 THEN 'last_week' WHEN scrobbles_last_month > 0 THEN 'last_month'
       WHEN scrobbles_last_quarter > 0 THEN 'last_quarter' WHEN scrobbles_last_half_year > 0 THEN 'last_half_year'
       WHEN scrobbles_last_year > 0 THEN 'last_year' END AS period,
  CASE WHEN scrobbles_last_week > 0 THEN scrobbles_last_week WHEN scrobbles_last_month > 0 THEN scrobbles_last_month
       WHEN scrobbles_last_quarter > 0 THEN scrobbles_last_quarter WHEN scrobbles_last_half_year > 0 THEN scrobbles_last_half_year
       WHEN scrobbles_last_year > 0 THEN scrobbles_last_year END AS plays
FROM td
