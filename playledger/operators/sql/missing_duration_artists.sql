-- over plays
, m AS (SELECT t.id, t.name AS track_name, a.name AS artist_name, coalesce(c.n, 0) AS plays
        FROM tracks t JOIN artists a ON t.artist_id = a.id
        LEFT JOIN (SELECT track_id, count(*) AS n FROM plays GROUP BY track_id) c ON c.track_id = t.id
        WHERE t.duration_ms IS NULL OR t.duration_ms = 0),
ma AS (SELECT artist_name, count(*) AS missing_tracks, sum(plays) AS total_scrobbles FROM m GROUP BY artist_name)
SELECT artist_name, missing_tracks, CAST(total_scrobbles AS BIGINT) AS total_scrobbles FROM ma ORDER BY total_scrobbles DESC, missing_tracks DESC, artist_name LIMIT 1
