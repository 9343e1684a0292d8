-- The outcome of appending each staff list whole or not at all.
-- uses: screened_employees
SELECT file_name, count(raw_line) AS n_lines, count(error_code) AS n_invalid,
       count(*) FILTER (error_code IS NULL AND n_sharing > 1) AS n_key_clashes,
       if(n_invalid + n_key_clashes > 0, 'failed', 'loaded') AS status,
       if(status = 'loaded', n_lines, 0) AS rows_loaded
FROM (SELECT DISTINCT file_name FROM employee_file)
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY employee_id, error_code) AS n_sharing FROM screened_employees
) USING (file_name)
GROUP BY file_name
