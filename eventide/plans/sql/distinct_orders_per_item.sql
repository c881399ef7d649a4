-- Per item of the stored model: distinct order ids and the earliest date.
SELECT item_id, COUNT(DISTINCT id) AS num_orders, MIN(event_date) AS first_event_date FROM model_rows GROUP BY item_id
