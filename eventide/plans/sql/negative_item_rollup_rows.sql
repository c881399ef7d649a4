-- Rollup rows whose item id is negative.
SELECT * FROM (SELECT item_id, COUNT(DISTINCT id) AS num_orders, MIN(event_date) AS first_event_date FROM model_rows GROUP BY item_id) WHERE item_id < 0
