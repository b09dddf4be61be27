WITH b AS (SELECT id, name, trim(regexp_replace(regexp_replace(name, '[ \t\n\x0B\f\r]*\([^)]*\).*$', ''), '[ \t\n\x0B\f\r]+-.*$', ''), ' ') AS base FROM tracks)
SELECT x.id AS track_id, y.id, y.name AS track, '/tracks/' || CAST(y.id AS VARCHAR) AS track_url
FROM b x JOIN b y ON x.base = y.base AND x.id <> y.id WHERE x.base <> ''
