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
SELECT id, play_count_4w, prev_play_count_4w, play_count_4w - prev_play_count_4w AS play_delta_4w,
  CASE WHEN prev_play_count_4w = 0 THEN NULL ELSE (play_count_4w - prev_play_count_4w) / prev_play_count_4w END AS play_pct_delta_4w,
  rank_4w, prev_rank_4w, CASE WHEN rank_4w IS NOT NULL AND prev_rank_4w IS NOT NULL THEN prev_rank_4w - rank_4w END AS rank_delta_4w,
  CASE WHEN rank_4w IS NULL AND prev_rank_4w IS NULL THEN 'not ranked' WHEN prev_rank_4w IS NULL THEN 'new entry'
       WHEN rank_4w IS NULL THEN 'dropped out' WHEN rank_4w < prev_rank_4w THEN 'improved'
       WHEN rank_4w > prev_rank_4w THEN 'declined' ELSE 'unchanged' END AS rank_status_4w,
  (rank_4w IS NOT NULL AND prev_rank_4w IS NOT NULL) AS has_rank_delta_4w, play_count_6m, prev_play_count_6m, play_count_6m - prev_play_count_6m AS play_delta_6m,
  CASE WHEN prev_play_count_6m = 0 THEN NULL ELSE (play_count_6m - prev_play_count_6m) / prev_play_count_6m END AS play_pct_delta_6m,
  rank_6m, prev_rank_6m, CASE WHEN rank_6m IS NOT NULL AND prev_rank_6m IS NOT NULL THEN prev_rank_6m - rank_6m END AS rank_delta_6m,
  CASE WHEN rank_6m IS NULL AND prev_rank_6m IS NULL THEN 'not ranked' WHEN prev_rank_6m IS NULL THEN 'new entry'
       WHEN rank_6m IS NULL THEN 'dropped out' WHEN rank_6m < prev_rank_6m THEN 'improved'
       WHEN rank_6m > prev_rank_6m THEN 'declined' ELSE 'unchanged' END AS rank_status_6m,
  (rank_6m IS NOT NULL AND prev_rank_6m IS NOT NULL) AS has_rank_delta_6m FROM pr
