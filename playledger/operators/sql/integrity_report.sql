SELECT 'artist_duplicate_id' AS "check", coalesce(sum(n), 0) AS violations FROM (SELECT count(*) n FROM artists GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'track_duplicate_id', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM tracks GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'play_duplicate_id', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM scrobbles GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'artist_duplicate_name', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM artists GROUP BY name HAVING count(*) > 1)
UNION ALL SELECT 'track_duplicate_key', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM tracks GROUP BY artist_id, name HAVING count(*) > 1)
UNION ALL SELECT 'play_duplicate_key', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM scrobbles GROUP BY track_id, "timestamp" HAVING count(*) > 1)
UNION ALL SELECT 'null_name', (SELECT count(*) FROM artists WHERE name IS NULL) + (SELECT count(*) FROM tracks WHERE name IS NULL)
UNION ALL SELECT 'track_orphan_artist', count(*) FROM tracks t WHERE t.artist_id IS NULL OR NOT EXISTS (SELECT 1 FROM artists a WHERE a.id = t.artist_id)
UNION ALL SELECT 'play_orphan_track', count(*) FROM scrobbles s WHERE s.track_id IS NULL OR NOT EXISTS (SELECT 1 FROM tracks t WHERE t.id = s.track_id)
