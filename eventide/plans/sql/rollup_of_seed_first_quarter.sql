-- The item rollup of the seed's rows dated in the first quarter of 2020.
WITH seed AS (
  SELECT
    line_no,
    CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id, ' ') AS INTEGER) END AS id,
    CASE WHEN regexp_full_match(trim(item_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(item_id, ' ') AS INTEGER) END AS item_id,
    CASE WHEN regexp_full_match(trim(event_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(trim(event_date, ' ') AS DATE) END AS event_date
  FROM seed_rows
)
SELECT item_id, COUNT(DISTINCT id) AS num_orders, MIN(event_date) AS first_event_date FROM (SELECT * FROM seed WHERE event_date BETWEEN DATE '2020-01-01' AND DATE '2020-03-31') GROUP BY item_id
