-- over plays
, counts AS (
  SELECT artist_id, count(*) AS n FROM plays JOIN tracks ON tracks.id = track_id GROUP BY artist_id
), named AS (
  SELECT id, name, coalesce(n, 0) AS scrobbles, regexp_replace(lower(strip_accents(name)), '[^\p{L}\p{N}]', '', 'g') AS folded
  FROM artists LEFT JOIN counts ON artist_id = id
)
SELECT first_value(id) OVER (PARTITION BY folded ORDER BY scrobbles DESC, id) AS main_id, id, name, scrobbles
FROM named WHERE folded <> '' QUALIFY count(*) OVER (PARTITION BY folded) > 1
