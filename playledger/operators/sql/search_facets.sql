-- over plays
, cat AS (
SELECT t.id AS track_id, t.name AS track, a.name AS artist, t.album_name AS album, coalesce(c.n, 0) AS scrobbles
FROM tracks t JOIN artists a ON t.artist_id = a.id LEFT JOIN (SELECT track_id, count(*) AS n FROM plays GROUP BY track_id) c ON c.track_id = t.id)
, hits AS (SELECT * FROM cat WHERE track ILIKE '%harbor%' OR artist ILIKE '%harbor%' OR album ILIKE '%harbor%'
ORDER BY scrobbles DESC, track_id LIMIT 10)
, f AS (SELECT 'track' AS dimension, track AS value, scrobbles FROM hits
        UNION ALL SELECT 'artist', artist, scrobbles FROM hits
        UNION ALL SELECT 'album', album, scrobbles FROM hits WHERE album IS NOT NULL),
s AS (SELECT dimension, value, sum(scrobbles) AS scrobbles FROM f GROUP BY dimension, value)
SELECT dimension, value, CAST(scrobbles AS BIGINT) AS scrobbles FROM s
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY scrobbles DESC, value) <= 10
