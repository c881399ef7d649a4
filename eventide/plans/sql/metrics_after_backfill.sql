-- The published metrics with windows starting 2026-06-01 00:30 to 02:00 recounted.
WITH payload AS (
  SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j,
         "timestamp" AS broker_time
  FROM log_records
), logs AS (
  SELECT
    CASE WHEN json_type(j, '$."action"') = 'VARCHAR' THEN json_extract_string(j, '$."action"') END AS action,
    CASE WHEN json_type(j, '$."page"') = 'VARCHAR' THEN json_extract_string(j, '$."page"') END AS page,
    CASE json_type(j, '$."timestamp"')
      WHEN 'VARCHAR' THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$."timestamp"') AS TIMESTAMPTZ))
      WHEN 'UBIGINT' THEN timezone('UTC', to_timestamp(CAST(json_extract(j, '$."timestamp"') AS BIGINT)))
      WHEN 'BIGINT' THEN timezone('UTC', to_timestamp(CAST(json_extract(j, '$."timestamp"') AS BIGINT)))
    END AS ts,
    broker_time
  FROM payload
), stored AS (
  SELECT timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, action, page, count
  FROM minute_metrics
), fresh AS (
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end,
       action, page, COUNT(*) AS count
FROM logs WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT window_start, window_end, action, page, count FROM stored
WHERE NOT (window_start >= TIMESTAMP '2026-06-01 00:30:00' AND window_start < TIMESTAMP '2026-06-01 02:00:00')
UNION ALL
SELECT * FROM fresh WHERE window_start >= TIMESTAMP '2026-06-01 00:30:00' AND window_start < TIMESTAMP '2026-06-01 02:00:00'
