-- over plays
SELECT listen_date AS day, count(*) AS scrobbles FROM plays GROUP BY listen_date ORDER BY day DESC
