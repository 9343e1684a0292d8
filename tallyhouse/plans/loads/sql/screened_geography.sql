-- Every data line of the postal code files with its typed values and first error.
-- uses: cp1252_lines
SELECT * EXCLUDE (error), error[1] AS error_code, error[2] AS error_column
FROM (
    SELECT file_name, line_no, raw_line, [trim(field, ' ') FOR field IN string_split(raw_line, '|')] AS f,
           f[1] AS region, f[2] AS state, f[3] AS city,
           CASE WHEN regexp_full_match(f[4], '[0-9]{1,9}') THEN TRY_CAST(f[4] AS INTEGER) END AS postal_code,
           CASE WHEN len(f) != 4 THEN ['field_count', NULL]
                WHEN length(region) > 50 THEN ['too_long', 'region']
                WHEN length(state) > 50 THEN ['too_long', 'state']
                WHEN length(city) > 50 THEN ['too_long', 'city']
                WHEN postal_code IS NULL THEN [if(f[4] = '', 'missing', 'conversion'), 'code'] END AS error
    FROM cp1252_lines
    WHERE feed = 'region_file' AND trim(raw_line, ' ') != ''
)
