-- Violations of the two item rollup audits and whether the rollup is published.
WITH r AS (SELECT item_id, COUNT(DISTINCT id) AS num_orders, MIN(event_date) AS first_event_date FROM model_rows GROUP BY item_id),
c AS (
  SELECT (SELECT COUNT(*) FROM r WHERE item_id < 0) AS neg,
         (SELECT COUNT(*) FROM (SELECT item_id FROM r WHERE item_id IS NOT NULL GROUP BY item_id HAVING COUNT(*) > 1)) AS dup
)
SELECT 'item_id_non_negative' AS audit, neg AS violations, neg = 0 AS passed, neg + dup = 0 AS published FROM c
UNION ALL SELECT 'unique_item_id', dup, dup = 0, neg + dup = 0 FROM c
