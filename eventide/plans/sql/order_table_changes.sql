-- Per order item, what the order upsert changes in the stored table.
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
), stored AS (
  SELECT order_id, order_number, user_id, product_id, quantity, price, status, total,
         timezone('UTC', "timestamp") AS "timestamp", kafka_offset, kafka_partition, kafka_topic
  FROM order_state
), merged AS (
  SELECT COALESCE(t.order_id, b.order_id) AS order_id,
         CASE WHEN t.order_id IS NULL THEN b.order_number ELSE t.order_number END AS order_number,
         CASE WHEN t.order_id IS NULL THEN b.user_id ELSE t.user_id END AS user_id,
         CASE WHEN t.order_id IS NULL THEN b.product_id ELSE t.product_id END AS product_id,
         CASE WHEN t.order_id IS NULL THEN b.quantity ELSE t.quantity END AS quantity,
         CASE WHEN t.order_id IS NULL THEN b.price ELSE t.price END AS price,
         CASE WHEN b.order_id IS NOT NULL AND (t.order_id IS NULL OR (TRUE)) THEN b.status ELSE t.status END AS status,
         CASE WHEN t.order_id IS NULL THEN b.total ELSE t.total END AS total,
         CASE WHEN b.order_id IS NOT NULL AND (t.order_id IS NULL OR (TRUE)) THEN b."timestamp" ELSE t."timestamp" END AS "timestamp",
         CASE WHEN b.order_id IS NOT NULL AND (t.order_id IS NULL OR (TRUE)) THEN b.kafka_offset ELSE t.kafka_offset END AS kafka_offset,
         CASE WHEN b.order_id IS NOT NULL AND (t.order_id IS NULL OR (TRUE)) THEN b.kafka_partition ELSE t.kafka_partition END AS kafka_partition,
         CASE WHEN b.order_id IS NOT NULL AND (t.order_id IS NULL OR (TRUE)) THEN b.kafka_topic ELSE t.kafka_topic END AS kafka_topic
  FROM stored t FULL OUTER JOIN (SELECT * FROM latest WHERE order_id IS NOT NULL) b ON t.order_id = b.order_id
)
SELECT COALESCE(p.order_id, d.order_id) AS order_id,
       CASE WHEN p.order_id IS NULL THEN 'added' WHEN d.order_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN p.order_id IS NULL OR d.order_id IS NULL THEN []::VARCHAR[] ELSE list_filter([
         CASE WHEN p.order_number IS DISTINCT FROM d.order_number THEN 'order_number' END,
         CASE WHEN p.user_id IS DISTINCT FROM d.user_id THEN 'user_id' END,
         CASE WHEN p.product_id IS DISTINCT FROM d.product_id THEN 'product_id' END,
         CASE WHEN p.quantity IS DISTINCT FROM d.quantity THEN 'quantity' END,
         CASE WHEN p.price IS DISTINCT FROM d.price THEN 'price' END,
         CASE WHEN p.status IS DISTINCT FROM d.status THEN 'status' END,
         CASE WHEN p.total IS DISTINCT FROM d.total THEN 'total' END,
         CASE WHEN p."timestamp" IS DISTINCT FROM d."timestamp" THEN 'timestamp' END,
         CASE WHEN p.kafka_offset IS DISTINCT FROM d.kafka_offset THEN 'kafka_offset' END,
         CASE WHEN p.kafka_partition IS DISTINCT FROM d.kafka_partition THEN 'kafka_partition' END,
         CASE WHEN p.kafka_topic IS DISTINCT FROM d.kafka_topic THEN 'kafka_topic' END
       ], lambda x: x IS NOT NULL) END AS changed_columns
FROM stored p FULL OUTER JOIN merged d ON p.order_id = d.order_id
WHERE p.order_id IS NULL OR d.order_id IS NULL OR (p.order_number, p.user_id, p.product_id, p.quantity, p.price, p.status, p.total,
      p."timestamp", p.kafka_offset, p.kafka_partition, p.kafka_topic) IS DISTINCT FROM
      (d.order_number, d.user_id, d.product_id, d.quantity, d.price, d.status, d.total,
      d."timestamp", d.kafka_offset, d.kafka_partition, d.kafka_topic)
