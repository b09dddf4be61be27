-- over plays
SELECT listen_hour AS hour, count(*) AS plays FROM plays GROUP BY listen_hour ORDER BY hour
