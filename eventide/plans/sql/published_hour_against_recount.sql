-- Added, removed and changed minute counts between the published hour and a recount.
WITH logs AS (
  SELECT CASE json_type(j, '$."log_id"') WHEN 'VARCHAR' THEN json_extract_string(j, '$."log_id"')
      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."log_id"') AS VARCHAR) END AS log_id, CASE WHEN json_type(j, '$."user_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$."user_id"') AS INTEGER) END AS user_id, CASE json_type(j, '$."action"') WHEN 'VARCHAR' THEN json_extract_string(j, '$."action"')
      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."action"') AS VARCHAR) END AS action, CASE json_type(j, '$."page"') WHEN 'VARCHAR' THEN json_extract_string(j, '$."page"')
      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."page"') AS VARCHAR) END AS page, CASE json_type(j, '$."timestamp"')
      WHEN 'VARCHAR' THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$."timestamp"') AS TIMESTAMPTZ))
      WHEN 'UBIGINT' THEN timezone('UTC', to_timestamp(CAST(json_extract(j, '$."timestamp"') AS BIGINT)))
      WHEN 'BIGINT' THEN timezone('UTC', to_timestamp(CAST(json_extract(j, '$."timestamp"') AS BIGINT))) END AS timestamp,
         timezone('UTC', broker_time) AS broker_time
  FROM (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j,
           "timestamp" AS broker_time
    FROM log_records
  )
), prod AS (
  SELECT timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, action, page, count
  FROM minute_metrics
), dev AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
         time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end, action, page, COUNT(*) AS count
  FROM logs
  WHERE "timestamp" >= TIMESTAMP '2026-06-01 00:00:00' AND "timestamp" < TIMESTAMP '2026-06-01 01:00:00'
  GROUP BY ALL
)
SELECT COALESCE(p.window_start, d.window_start) AS window_start, COALESCE(p.window_end, d.window_end) AS window_end,
       CASE WHEN p.window_start IS NULL THEN d.action ELSE p.action END AS action,
       CASE WHEN p.window_start IS NULL THEN d.page ELSE p.page END AS page,
       CASE WHEN p.window_start IS NULL THEN 'added' WHEN d.window_start IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN p.window_start IS NOT NULL AND d.window_start IS NOT NULL THEN ['count'] ELSE []::VARCHAR[] END AS changed_columns,
       p.count AS prod_count, d.count AS dev_count
FROM prod p FULL OUTER JOIN dev d
  ON p.window_start = d.window_start AND p.window_end = d.window_end
 AND p.action IS NOT DISTINCT FROM d.action AND p.page IS NOT DISTINCT FROM d.page
WHERE p.window_start IS NULL OR d.window_start IS NULL OR p.count <> d.count
