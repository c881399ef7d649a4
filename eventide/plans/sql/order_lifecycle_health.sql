-- Per order: completion, illegal moves of its items and items whose stated total is wrong.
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
), events AS (
  SELECT order_id, status, "timestamp", MIN((kafka_partition, kafka_offset)) AS pos
  FROM orders WHERE order_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY order_id, status, "timestamp"
), moves AS (
  SELECT order_id,
         LAG(status) OVER w AS from_status, status AS to_status, "timestamp",
         pos[1] AS kafka_partition, pos[2] AS kafka_offset,
         ROW_NUMBER() OVER w = 1 AS is_first
  FROM events
  WINDOW w AS (PARTITION BY order_id ORDER BY "timestamp", pos[1], pos[2])
), illegal AS (
  SELECT m.order_id, m.from_status, m.to_status, m."timestamp", m.kafka_partition, m.kafka_offset FROM moves m
  WHERE NOT EXISTS (SELECT 1 FROM status_moves s
                    WHERE s.from_status IS NOT DISTINCT FROM m.from_status AND s.to_status = m.to_status)
), items AS (SELECT * FROM latest WHERE order_id IS NOT NULL),
sums AS (
  SELECT order_number, SUM(price * quantity) AS s FROM items WHERE order_number IS NOT NULL GROUP BY order_number
), totals AS (
  SELECT i.order_id, i.order_number, i.price, i.quantity, i.total,
         CASE WHEN abs(s.s) < 100000000 THEN CAST(s.s AS DECIMAL(10, 2)) END AS order_total
  FROM items i LEFT JOIN sums s ON i.order_number = s.order_number
), completion AS (
  SELECT order_number, COUNT(*) AS items,
         COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('delivered', 'cancelled', 'refunded', 'lost')) AS open_items
  FROM latest WHERE order_id IS NOT NULL AND order_number IS NOT NULL GROUP BY order_number
),
bad_moves AS (
  SELECT l.order_number, COUNT(*) AS n FROM illegal i JOIN latest l ON i.order_id = l.order_id GROUP BY l.order_number
), bad_totals AS (
  SELECT order_number, COUNT(*) FILTER (WHERE total <> order_total) AS n FROM totals WHERE order_number IS NOT NULL GROUP BY order_number
)
SELECT c.order_number, c.items, c.open_items, c.open_items = 0 AS closed,
       COALESCE(m.n, 0) AS illegal_moves, COALESCE(t.n, 0) AS mismatched_items
FROM completion c LEFT JOIN bad_moves m ON c.order_number = m.order_number
LEFT JOIN bad_totals t ON c.order_number = t.order_number
