-- Rows each streaming sink writes per hourly broker batch.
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
), batched AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, broker_time) AS batch_hour FROM logs
), marks AS (
  SELECT batch_hour, MAX(MAX("timestamp")) OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - INTERVAL 5 MINUTE AS watermark
  FROM batched GROUP BY batch_hour
), kept AS (
  SELECT b.*, time_bucket(INTERVAL 1 MINUTE, b."timestamp") AS window_start,
         time_bucket(INTERVAL 1 MINUTE, b."timestamp") + INTERVAL 1 MINUTE AS window_end
  FROM batched b JOIN marks USING (batch_hour)
  WHERE b."timestamp" IS NOT NULL
    AND (watermark IS NULL OR time_bucket(INTERVAL 1 MINUTE, b."timestamp") + INTERVAL 1 MINUTE > watermark)
), emitted AS (
  SELECT batch_hour, window_start, window_end, action, page,
         SUM(COUNT(*)) OVER (PARTITION BY window_start, window_end, action, page ORDER BY batch_hour) AS count
  FROM kept GROUP BY batch_hour, window_start, window_end, action, page
),
order_ids AS (
  SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) AS batch_hour,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                   AND json_type(decode(value), '$."order_id"') NOT IN ('NULL')
              THEN CASE json_type(decode(value), '$."order_id"') WHEN 'VARCHAR' THEN json_extract_string(decode(value), '$."order_id"')
                        ELSE CAST(json_extract(decode(value), '$."order_id"') AS VARCHAR) END END AS order_id
  FROM order_records
)
SELECT 'sales' AS sink, time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) AS batch_hour, COUNT(*) AS rows
FROM sale_records GROUP BY 2
UNION ALL
SELECT 'orders', batch_hour, COUNT(DISTINCT order_id) FROM order_ids GROUP BY batch_hour
UNION ALL
SELECT 'logs_metrics', h.batch_hour, COALESCE(e.n, 0)
FROM (SELECT DISTINCT batch_hour FROM batched) h
LEFT JOIN (SELECT batch_hour, COUNT(*) AS n FROM emitted GROUP BY batch_hour) e USING (batch_hour)
