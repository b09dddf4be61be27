-- over plays
SELECT * FROM plays
