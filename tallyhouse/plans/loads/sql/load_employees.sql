-- The employees whose valid lines all agree.
-- uses: screened_employees
SELECT * FROM (
    SELECT DISTINCT employee_id, employee_name, category, hire_date, birth_date, education_level, gender
    FROM screened_employees WHERE error_code IS NULL
)
QUALIFY count(*) OVER (PARTITION BY employee_id) = 1
