SELECT t.id, t.name AS track_name, a.name AS artist_name FROM tracks t JOIN artists a ON t.artist_id = a.id
