WITH f AS (
  SELECT track_id, seq, value, regexp_replace(value, '^[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g') AS v FROM duration_fixes
), p AS (
  SELECT *, string_split(v, ':') AS parts FROM f
), m AS (
  SELECT *,
    CASE WHEN v IS NULL OR v = '' OR lower(v) IN ('skip', 's', 'done', 'd', 'q') THEN NULL
         WHEN NOT contains(v, ':') THEN (CASE WHEN regexp_full_match(v, '^[+-]?[0-9]+$') THEN TRY_CAST(v AS BIGINT) END)
         WHEN len(parts) = 2 AND regexp_full_match(parts[1], '^[+-]?[0-9]+$') AND regexp_full_match(parts[2], '^[+-]?[0-9]+$')
           THEN TRY_CAST((TRY_CAST(parts[1] AS HUGEINT) * 60 + TRY_CAST(parts[2] AS HUGEINT)) * 1000 AS BIGINT)
         WHEN len(parts) = 3 AND regexp_full_match(parts[1], '^[+-]?[0-9]+$') AND regexp_full_match(parts[2], '^[+-]?[0-9]+$') AND regexp_full_match(parts[3], '^[+-]?[0-9]+$')
           THEN TRY_CAST((TRY_CAST(parts[1] AS HUGEINT) * 3600 + TRY_CAST(parts[2] AS HUGEINT) * 60 + TRY_CAST(parts[3] AS HUGEINT)) * 1000 AS BIGINT)
    END AS ms,
    (value IS NULL OR v = '' OR lower(v) IN ('skip', 's', 'done', 'd', 'q')) AS skipped
  FROM p
)
SELECT track_id, seq, value,
       CASE WHEN NOT skipped AND ms > 0 THEN ms END AS duration_ms,
       CASE WHEN skipped THEN 'skipped' WHEN ms IS NULL OR ms <= 0 THEN 'rejected' ELSE 'ok' END AS status
FROM m
