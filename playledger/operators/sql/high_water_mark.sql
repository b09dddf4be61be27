SELECT max("timestamp") AS max_ts FROM scrobbles
