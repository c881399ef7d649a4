-- Every activity message decoded with the declared logs schema.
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
)
SELECT log_id, user_id, action, page, "timestamp" FROM logs
