-- over plays
SELECT CAST(h.hour AS INTEGER) AS hour,
       CASE WHEN h.hour = 0 THEN '12 AM' WHEN h.hour < 12 THEN h.hour || ' AM' WHEN h.hour = 12 THEN '12 PM' ELSE (h.hour - 12) || ' PM' END AS label,
       coalesce(c.plays, 0) AS plays
FROM range(24) h(hour) LEFT JOIN (SELECT listen_hour, count(*) AS plays FROM plays GROUP BY listen_hour) c ON c.listen_hour = h.hour
ORDER BY hour
