SELECT id, name, 'tracks/' || CAST(id AS VARCHAR) AS link FROM tracks
