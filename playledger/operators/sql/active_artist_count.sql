-- over plays
SELECT count(DISTINCT a.id) AS total_artists FROM plays p JOIN tracks t ON p.track_id = t.id JOIN artists a ON t.artist_id = a.id
