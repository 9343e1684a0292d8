-- The staff lines that are invalid or whose id is in dispute.
-- uses: load_employees
SELECT file_name, raw_line, error_code, error_column FROM screened_employees WHERE error_code IS NOT NULL
UNION ALL
SELECT file_name, raw_line, 'duplicate_key', 'EMPLOYEE_ID'
FROM screened_employees ANTI JOIN load_employees USING (employee_id)
WHERE error_code IS NULL
