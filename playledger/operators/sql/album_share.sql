-- over plays
, c AS (SELECT t.artist_id, t.album_name AS album, t.id AS track_id, t.name AS track, count(*) AS plays
        FROM plays p JOIN tracks t ON p.track_id = t.id WHERE t.album_name IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT artist_id, album, track_id, track, plays, total_album_plays, plays / total_album_plays AS pct_of_album FROM (
  SELECT *, sum(plays) OVER (PARTITION BY artist_id, album) AS total_album_plays,
         row_number() OVER (PARTITION BY artist_id, album ORDER BY plays DESC, track, track_id) AS r FROM c) WHERE r <= 10
