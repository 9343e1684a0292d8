-- Every data line of the staff lists with its typed values and first error.
-- uses: cp1252_lines
SELECT * EXCLUDE (error), error[1] AS error_code, error[2] AS error_column
FROM (
    SELECT file_name, line_no, raw_line, f,
           CASE WHEN regexp_full_match(f[1], ' *[0-9]{1,18} *') THEN TRY_CAST(f[1] AS BIGINT) END AS employee_id,
           f[2] AS employee_name, f[3] AS category, dates[1] AS hire_date, dates[2] AS birth_date,
           f[6] AS education_level, f[7] AS gender,
           CASE WHEN len(f) != 7 THEN ['field_count', NULL]
                WHEN employee_id IS NULL THEN [if(trim(f[1], ' ') = '', 'missing', 'conversion'), 'EMPLOYEE_ID']
                WHEN length(f[2]) > 100 THEN ['too_long', 'FULL_NAME']
                WHEN length(f[3]) > 50 THEN ['too_long', 'CATEGORY']
                WHEN hire_date IS NULL THEN [if(trim(f[4], ' ') = '', 'missing', 'conversion'), 'EMPLOYMENT_DATE']
                WHEN birth_date IS NULL THEN [if(trim(f[5], ' ') = '', 'missing', 'conversion'), 'BIRTH_DATE']
                WHEN length(f[6]) > 50 THEN ['too_long', 'EDUCATION_LEVEL']
                WHEN length(f[7]) > 20 THEN ['too_long', 'GENDER'] END AS error
    FROM (
        SELECT *, string_split(raw_line, ';') AS f, [
            CASE WHEN regexp_full_match(d, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d') AND NOT contains(d, '0000')
                 THEN CAST(try_strptime(d, ['%d/%m/%Y', '%Y-%m-%d']) AS DATE) END
            FOR d IN [trim(f[4], ' '), trim(f[5], ' ')]
        ] AS dates
        FROM cp1252_lines
        WHERE feed = 'employee_file' AND line_no > 1 AND trim(raw_line, ' ') != ''
    )
)
