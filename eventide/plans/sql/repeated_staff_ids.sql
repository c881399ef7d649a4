-- Staff ids on more than one row.
SELECT id, COUNT(*) AS rows FROM staff WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
