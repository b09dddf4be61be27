-- over plays
SELECT DISTINCT CAST(year(listen_date) AS INTEGER) AS year FROM plays ORDER BY year DESC
