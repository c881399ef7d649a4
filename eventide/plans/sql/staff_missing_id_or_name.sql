-- Staff rows with no id or no name.
SELECT id, name, salary FROM staff WHERE id IS NULL OR name IS NULL
