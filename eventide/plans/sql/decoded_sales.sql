-- Every sales message decoded, followed by its broker position.
WITH sales AS (
  SELECT
    CASE json_type(j, '$."sale_id"') WHEN 'VARCHAR' THEN json_extract_string(j, '$."sale_id"')
      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."sale_id"') AS VARCHAR) END AS sale_id,
    CASE WHEN json_type(j, '$."user_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$."user_id"') AS INTEGER) END AS user_id,
    CASE WHEN json_type(j, '$."product_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$."product_id"') AS INTEGER) END AS product_id,
    CASE WHEN abs(ROUND(TRY_CAST(CASE WHEN json_type(j, '$."amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$."amount"') AS VARCHAR)
               WHEN json_type(j, '$."amount"') = 'VARCHAR' THEN json_extract_string(j, '$."amount"') END AS DECIMAL(38, 10)), 2)) < 100000000 THEN CAST(ROUND(TRY_CAST(CASE WHEN json_type(j, '$."amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$."amount"') AS VARCHAR)
               WHEN json_type(j, '$."amount"') = 'VARCHAR' THEN json_extract_string(j, '$."amount"') END AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) END AS amount,
    CASE json_type(j, '$."timestamp"')
      WHEN 'VARCHAR' THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$."timestamp"') AS TIMESTAMPTZ))
      WHEN 'UBIGINT' THEN timezone('UTC', to_timestamp(CAST(json_extract(j, '$."timestamp"') AS BIGINT)))
      WHEN 'BIGINT' THEN timezone('UTC', to_timestamp(CAST(json_extract(j, '$."timestamp"') AS BIGINT))) END AS timestamp,
    "offset" AS kafka_offset, "partition" AS kafka_partition, topic AS kafka_topic,
    timezone('UTC', broker_time) AS broker_time
  FROM (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j,
           "offset", "partition", topic, "timestamp" AS broker_time
    FROM sale_records
  )
)
SELECT sale_id, user_id, product_id, amount, "timestamp", kafka_offset, kafka_partition, kafka_topic FROM sales
