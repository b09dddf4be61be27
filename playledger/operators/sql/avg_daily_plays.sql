-- over plays
SELECT avg(c) AS avg_counts FROM (SELECT count(*) AS c FROM plays GROUP BY listen_date)
