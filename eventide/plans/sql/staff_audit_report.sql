-- Violations of the three staff audits.
WITH c AS (
  SELECT
    (SELECT COUNT(*) FROM staff WHERE salary < 0) AS salary_non_negative,
    (SELECT COUNT(*) FROM staff WHERE id IS NULL OR name IS NULL) AS not_null_id_name,
    (SELECT COUNT(*) FROM (SELECT id FROM staff WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS unique_id
)
SELECT 'salary_non_negative' AS audit, salary_non_negative AS violations, salary_non_negative = 0 AS passed FROM c
UNION ALL SELECT 'not_null_id_name', not_null_id_name, not_null_id_name = 0 FROM c
UNION ALL SELECT 'unique_id', unique_id, unique_id = 0 FROM c
