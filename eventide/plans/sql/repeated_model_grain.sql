-- (id, event_date) pairs of the model held by more than one row.
SELECT id, event_date, COUNT(*) AS rows FROM model_rows WHERE id IS NOT NULL GROUP BY id, event_date HAVING COUNT(*) > 1
