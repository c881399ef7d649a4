-- Each day the catch-up loads and the seed lines it loads for it.
WITH seed AS (
  SELECT
    line_no,
    CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id, ' ') AS INTEGER) END AS id,
    CASE WHEN regexp_full_match(trim(item_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(item_id, ' ') AS INTEGER) END AS item_id,
    CASE WHEN regexp_full_match(trim(event_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(trim(event_date, ' ') AS DATE) END AS event_date
  FROM seed_rows
), missing AS (
  SELECT CAST(d AS DATE) AS day
  FROM range(DATE '2020-01-01', DATE '2020-04-01', INTERVAL 1 DAY) AS t(d)
  WHERE CAST(d AS DATE) NOT IN (SELECT day FROM loaded_days)
)
SELECT m.day, COUNT(s.line_no) AS rows FROM missing m LEFT JOIN seed s ON s.event_date = m.day GROUP BY m.day
