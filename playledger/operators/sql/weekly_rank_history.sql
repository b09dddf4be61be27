-- over plays
, w AS (SELECT CAST(date_trunc('week', listen_date) AS DATE) AS week, track_id, count(*) AS plays
        FROM plays WHERE track_id IN (SELECT id FROM tracks) GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY week ORDER BY plays DESC) AS rank FROM w)
SELECT r.week, r.track_id, r.plays, r.rank, p.rank AS prev_rank FROM r LEFT JOIN r p ON p.track_id = r.track_id AND p.week = r.week - INTERVAL 7 DAY
