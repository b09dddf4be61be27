WITH lp AS (
  SELECT track_id, "timestamp" AS ts_utc, make_timestamp(("timestamp" + 14400) * 1000000) AS ts_local
  FROM scrobbles WHERE track_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY track_id, "timestamp"
)
SELECT a.name AS artist, count(*) AS scrobbles
FROM lp p JOIN tracks t ON p.track_id = t.id JOIN artists a ON t.artist_id = a.id
WHERE year(p.ts_local) IN (2025, 2026)
GROUP BY a.name ORDER BY scrobbles DESC, artist LIMIT 10
