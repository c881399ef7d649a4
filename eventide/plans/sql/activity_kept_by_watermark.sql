-- Minute counts of a stream fed hourly broker batches that drops rows of windows closed by a
-- 5-minute watermark taken from all earlier batches.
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
), batched AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, timezone('UTC', broker_time)) AS batch_hour FROM logs
), marks AS (
  SELECT batch_hour, MAX(MAX(ts)) OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - INTERVAL 5 MINUTE AS watermark
  FROM batched GROUP BY batch_hour
)
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end,
       action, page, COUNT(*) AS count
FROM batched JOIN marks USING (batch_hour)
WHERE ts IS NOT NULL AND (watermark IS NULL OR time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE > watermark)
GROUP BY ALL
