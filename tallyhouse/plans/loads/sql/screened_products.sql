-- Every data line of the catalogue with its typed values and first error.
SELECT * EXCLUDE (error), error[1] AS error_code, error[2] AS error_column
FROM (
    SELECT file_name, line_no, content AS raw_line, [trim(field, ' ') FOR field IN string_split(content, '|')] AS f,
           CASE WHEN regexp_full_match(f[1], '[0-9]{1,18}') THEN TRY_CAST(f[1] AS BIGINT) END AS product_id,
           f[2] AS product_name, f[3] AS capacity,
           CASE WHEN len(f) != 3 THEN ['field_count', NULL]
                WHEN product_id IS NULL THEN [if(f[1] = '', 'missing', 'conversion'), 'code']
                WHEN length(product_name) > 50 THEN ['too_long', 'name']
                WHEN length(capacity) > 50 THEN ['too_long', 'package'] END AS error
    FROM product_file
    WHERE trim(content, ' ') != ''
)
