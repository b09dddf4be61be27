WITH lp AS (
  SELECT min(id) AS id, track_id, "timestamp" AS ts_utc, first(is_loved ORDER BY id) AS is_loved,
         make_timestamp(("timestamp" + 14400) * 1000000) AS ts_local
  FROM scrobbles WHERE track_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY track_id, "timestamp"
), plays AS (
  SELECT id, track_id, is_loved, ts_utc, ts_local, CAST(ts_local AS DATE) AS listen_date,
         CAST(hour(ts_local) AS INTEGER) AS listen_hour, dayname(ts_local) AS day_of_week,
         CAST(date_trunc('month', ts_local) AS DATE) AS listen_month
  FROM lp
)
