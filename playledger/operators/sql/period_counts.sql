-- over plays
, pc AS (
  SELECT p.track_id AS id,
    count(*) FILTER (WHERE ts_utc >= epoch(TIMESTAMP '2026-10-01' - INTERVAL 28 DAY)) AS play_count_4w,
    count(*) FILTER (WHERE ts_utc >= epoch(TIMESTAMP '2026-10-01' - INTERVAL 56 DAY) AND ts_utc < epoch(TIMESTAMP '2026-10-01' - INTERVAL 28 DAY)) AS prev_play_count_4w,
    count(*) FILTER (WHERE ts_utc >= epoch(TIMESTAMP '2026-10-01' - INTERVAL 6 MONTH)) AS play_count_6m,
    count(*) FILTER (WHERE ts_utc >= epoch(TIMESTAMP '2026-10-01' - INTERVAL 12 MONTH) AND ts_utc < epoch(TIMESTAMP '2026-10-01' - INTERVAL 6 MONTH)) AS prev_play_count_6m
  FROM plays p WHERE p.track_id IN (SELECT id FROM tracks) AND ts_utc >= epoch(TIMESTAMP '2026-10-01' - INTERVAL 12 MONTH)
  GROUP BY p.track_id
), pr AS (
  SELECT *,
    CASE WHEN play_count_4w > 0 THEN rank() OVER (ORDER BY CASE WHEN play_count_4w > 0 THEN play_count_4w END DESC NULLS LAST) END AS rank_4w,
    CASE WHEN prev_play_count_4w > 0 THEN rank() OVER (ORDER BY CASE WHEN prev_play_count_4w > 0 THEN prev_play_count_4w END DESC NULLS LAST) END AS prev_rank_4w,
    CASE WHEN play_count_6m > 0 THEN rank() OVER (ORDER BY CASE WHEN play_count_6m > 0 THEN play_count_6m END DESC NULLS LAST) END AS rank_6m,
    CASE WHEN prev_play_count_6m > 0 THEN rank() OVER (ORDER BY CASE WHEN prev_play_count_6m > 0 THEN prev_play_count_6m END DESC NULLS LAST) END AS prev_rank_6m
  FROM pc
)
SELECT * FROM pc
