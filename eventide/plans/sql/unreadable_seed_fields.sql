-- Seed lines with a present field that does not parse.
WITH seed AS (
  SELECT
    line_no,
    CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id, ' ') AS INTEGER) END AS id,
    CASE WHEN regexp_full_match(trim(item_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(item_id, ' ') AS INTEGER) END AS item_id,
    CASE WHEN regexp_full_match(trim(event_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(trim(event_date, ' ') AS DATE) END AS event_date
  FROM seed_rows
), raw AS (SELECT * FROM seed_rows)
SELECT s.line_no,
       list_filter([
         CASE WHEN trim(r.id, ' ') <> '' AND s.id IS NULL THEN 'id' END,
         CASE WHEN trim(r.item_id, ' ') <> '' AND s.item_id IS NULL THEN 'item_id' END,
         CASE WHEN trim(r.event_date, ' ') <> '' AND s.event_date IS NULL THEN 'event_date' END
       ], lambda x: x IS NOT NULL) AS bad_fields,
       r.id, r.item_id, r.event_date
FROM seed s JOIN raw r USING (line_no)
WHERE len(list_filter([
         CASE WHEN trim(r.id, ' ') <> '' AND s.id IS NULL THEN 'id' END,
         CASE WHEN trim(r.item_id, ' ') <> '' AND s.item_id IS NULL THEN 'item_id' END,
         CASE WHEN trim(r.event_date, ' ') <> '' AND s.event_date IS NULL THEN 'event_date' END
       ], lambda x: x IS NOT NULL)) > 0
