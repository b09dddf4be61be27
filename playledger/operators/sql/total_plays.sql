-- over plays
SELECT count(*) AS total_scrobbles FROM plays WHERE year(listen_date) IN (2025, 2026)
