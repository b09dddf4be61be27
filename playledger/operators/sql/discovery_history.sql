-- over plays
, known AS (
  SELECT listen_month, track_id, artist_id FROM plays
  JOIN tracks t ON t.id = track_id JOIN artists a ON a.id = artist_id WHERE ts_utc <> 0
), firsts AS (
  SELECT *, min(listen_month) OVER (PARTITION BY track_id) AS track_month,
         min(listen_month) OVER (PARTITION BY artist_id) AS artist_month
  FROM known
)
SELECT listen_month AS month, count(*) AS scrobbles, count(DISTINCT artist_id) AS active_artists,
       count(DISTINCT artist_id) FILTER (WHERE artist_month = listen_month) AS new_artists,
       count(DISTINCT track_id) FILTER (WHERE track_month = listen_month) AS new_tracks,
       count(*) FILTER (WHERE artist_month = listen_month) AS new_artist_scrobbles
FROM firsts GROUP BY listen_month
