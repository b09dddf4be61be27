-- over plays
, w AS (SELECT CAST(date_trunc('week', p.listen_date) AS DATE) AS week, count(*) AS c, sum(t.duration_ms) / 3600000.0 AS h
        FROM plays p JOIN tracks t ON p.track_id = t.id GROUP BY 1)
SELECT week, avg(c) OVER win AS plays, avg(h) OVER win AS hours FROM w
WINDOW win AS (ORDER BY week ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) ORDER BY week
