-- Actions per page per one-hour window of the activity topic.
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
)
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
       action, page, COUNT(*) AS count
FROM logs WHERE ts IS NOT NULL GROUP BY ALL
