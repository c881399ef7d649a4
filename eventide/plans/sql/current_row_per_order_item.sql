-- The newest message per non-NULL order_id, as the keyed order table holds it.
WITH orders AS (
  SELECT
    CASE json_type(j, '$."order_id"') WHEN 'VARCHAR' THEN json_extract_string(j, '$."order_id"')
      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."order_id"') AS VARCHAR) END AS order_id,
    CASE json_type(j, '$."order_number"') WHEN 'VARCHAR' THEN json_extract_string(j, '$."order_number"')
      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."order_number"') AS VARCHAR) END AS order_number,
    CASE WHEN json_type(j, '$."user_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$."user_id"') AS INTEGER) END AS user_id,
    CASE WHEN json_type(j, '$."product_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$."product_id"') AS INTEGER) END AS product_id,
    CASE WHEN json_type(j, '$."quantity"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$."quantity"') AS INTEGER) END AS quantity,
    CASE WHEN abs(ROUND(TRY_CAST(CASE WHEN json_type(j, '$."price"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$."price"') AS VARCHAR)
               WHEN json_type(j, '$."price"') = 'VARCHAR' THEN json_extract_string(j, '$."price"') END AS DECIMAL(38, 10)), 2)) < 100000000 THEN CAST(ROUND(TRY_CAST(CASE WHEN json_type(j, '$."price"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$."price"') AS VARCHAR)
               WHEN json_type(j, '$."price"') = 'VARCHAR' THEN json_extract_string(j, '$."price"') END AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) END AS price,
    CASE json_type(j, '$."status"') WHEN 'VARCHAR' THEN json_extract_string(j, '$."status"')
      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."status"') AS VARCHAR) END AS status,
    CASE WHEN abs(ROUND(TRY_CAST(CASE WHEN json_type(j, '$."total"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$."total"') AS VARCHAR)
               WHEN json_type(j, '$."total"') = 'VARCHAR' THEN json_extract_string(j, '$."total"') END AS DECIMAL(38, 10)), 2)) < 100000000 THEN CAST(ROUND(TRY_CAST(CASE WHEN json_type(j, '$."total"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$."total"') AS VARCHAR)
               WHEN json_type(j, '$."total"') = 'VARCHAR' THEN json_extract_string(j, '$."total"') END AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) END AS total,
    CASE json_type(j, '$."timestamp"')
      WHEN 'VARCHAR' THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$."timestamp"') AS TIMESTAMPTZ))
      WHEN 'UBIGINT' THEN timezone('UTC', to_timestamp(CAST(json_extract(j, '$."timestamp"') AS BIGINT)))
      WHEN 'BIGINT' THEN timezone('UTC', to_timestamp(CAST(json_extract(j, '$."timestamp"') AS BIGINT))) END AS timestamp,
    "offset" AS kafka_offset, "partition" AS kafka_partition, topic AS kafka_topic,
    timezone('UTC', broker_time) AS broker_time
  FROM (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j,
           "offset", "partition", topic, "timestamp" AS broker_time
    FROM order_records
  )
), latest AS (
  SELECT * FROM orders
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id
                             ORDER BY "timestamp" DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1
)
SELECT order_id, order_number, user_id, product_id, quantity, price, status, total, "timestamp", kafka_offset, kafka_partition, kafka_topic FROM latest WHERE order_id IS NOT NULL
