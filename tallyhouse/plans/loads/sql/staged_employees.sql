-- The fields of the staff lines as written.
-- uses: screened_employees
SELECT file_name, line_no, f[1] AS employee_id, f[2] AS full_name, f[3] AS category, f[4] AS employment_date,
       f[5] AS birth_date, f[6] AS education_level, f[7] AS gender
FROM screened_employees
WHERE len(f) = 7
