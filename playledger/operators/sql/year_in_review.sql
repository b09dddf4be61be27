-- over plays
, yp AS (SELECT *, CAST(year(listen_date) AS INTEGER) AS year FROM plays),
j AS (SELECT yp.year, yp.listen_date, t.name AS track, t.duration_ms, t.artist_id, a.name AS artist
      FROM yp JOIN tracks t ON yp.track_id = t.id LEFT JOIN artists a ON t.artist_id = a.id),
base AS (SELECT year, count(*) AS plays FROM yp GROUP BY year),
mins AS (SELECT year, sum(duration_ms) / 60000.0 AS minutes FROM j GROUP BY year),
act AS (SELECT year, count(DISTINCT artist_id) AS active_artists FROM j WHERE artist IS NOT NULL GROUP BY year),
ta AS (SELECT year, artist AS top_artist FROM (SELECT year, artist, count(*) c FROM j WHERE artist IS NOT NULL GROUP BY 1, 2)
       QUALIFY row_number() OVER (PARTITION BY year ORDER BY c DESC, artist) = 1),
tt AS (SELECT year, track AS top_track FROM (SELECT year, track, count(*) c FROM j GROUP BY 1, 2)
       QUALIFY row_number() OVER (PARTITION BY year ORDER BY c DESC, track) = 1),
pk AS (SELECT year, listen_date AS peak_day FROM (SELECT year, listen_date, count(*) c FROM yp GROUP BY 1, 2)
       QUALIFY row_number() OVER (PARTITION BY year ORDER BY c DESC, listen_date) = 1)
SELECT base.year, plays, minutes, act.active_artists, top_artist, top_track, peak_day
FROM base LEFT JOIN mins USING (year) LEFT JOIN act USING (year) LEFT JOIN ta USING (year) LEFT JOIN tt USING (year) LEFT JOIN pk USING (year)
