-- Every data line of the stock files with its typed values and first error.
-- uses: load_products
SELECT * EXCLUDE (error), error[1] AS error_code, error[2] AS error_column
FROM (
    SELECT *,
           try_strptime(if(ends_with(t.day, '0000'), NULL, t.day), '%m/%d/%Y')
               + to_hours(TRY_CAST(t.hour AS INTEGER) % 12 + if(t.half = 'p', 12, 0))
               + to_minutes(TRY_CAST(t.minute AS INTEGER)) + to_seconds(TRY_CAST(t.second AS INTEGER)) AS stock_time,
           CASE WHEN len(f) != 3 THEN ['field_count', NULL]
                WHEN product_id IS NULL THEN [if(f[1] = '', 'missing', 'conversion'), 'code']
                WHEN length(stock_time_raw) > 50 THEN ['too_long', 'time']
                WHEN quantity IS NULL THEN [if(f[3] = '', 'missing', 'conversion'), 'quantity']
                WHEN product_id NOT IN (SELECT product_id FROM load_products) THEN ['orphan', 'code'] END AS error
    FROM (
        SELECT file_name, line_no, content AS raw_line,
               [trim(field, ' ') FOR field IN string_split(content, chr(9))] AS f,
               CASE WHEN regexp_full_match(f[1], '[0-9]{1,18}') THEN TRY_CAST(f[1] AS BIGINT) END AS product_id,
               f[2] AS stock_time_raw,
               CASE WHEN regexp_full_match(f[3], '-?[0-9]{1,9}') THEN TRY_CAST(f[3] AS INTEGER) END AS quantity,
               regexp_extract(f[2], '^(\d\d/\d\d/\d{4}) (0[1-9]|1[012]):([0-5]\d|60):([0-5]\d|60) ([ap])\.m\.$',
                              ['day', 'hour', 'minute', 'second', 'half']) AS t
        FROM stock_file
        WHERE trim(content, ' ') != ''
    )
)
