SELECT count(DISTINCT id) AS total_artists FROM artists
