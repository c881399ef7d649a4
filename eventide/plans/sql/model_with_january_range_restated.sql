-- The model with 2020-01-10..20 restated from the seed.
WITH seed AS (
  SELECT
    line_no,
    CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id, ' ') AS INTEGER) END AS id,
    CASE WHEN regexp_full_match(trim(item_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(item_id, ' ') AS INTEGER) END AS item_id,
    CASE WHEN regexp_full_match(trim(event_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(trim(event_date, ' ') AS DATE) END AS event_date
  FROM seed_rows
)
SELECT id, item_id, event_date FROM model_rows WHERE NOT (event_date BETWEEN DATE '2020-01-10' AND DATE '2020-01-20')
UNION ALL
SELECT id, item_id, event_date FROM seed WHERE event_date BETWEEN DATE '2020-01-10' AND DATE '2020-01-20'
