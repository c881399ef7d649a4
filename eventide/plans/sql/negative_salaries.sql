-- Staff rows with a negative salary.
SELECT id, name, salary FROM staff WHERE salary < 0
