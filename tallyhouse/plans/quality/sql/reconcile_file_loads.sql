-- What became of the lines of each delimited feed.
-- uses: screened_feeds, stock_records
SELECT feed, n_read, n_read - count(raw_line) AS n_skipped, count(error_code) AS n_invalid,
       count(*) FILTER (error_code IS NULL AND NOT key_loaded) AS n_clashing,
       count(*) FILTER (error_code IS NULL AND key_loaded) - n_loaded AS n_repeats, n_loaded
FROM (
    SELECT 'employee_file' AS feed, count(*) AS n_read, (SELECT count(*) FROM load_employees) AS n_loaded
    FROM employee_file
    UNION ALL SELECT 'region_file', count(*), (SELECT count(*) FROM load_geography) FROM region_file
    UNION ALL SELECT 'product_file', count(*), (SELECT count(*) FROM load_products) FROM product_file
    UNION ALL SELECT 'stock_file', count(*), (SELECT count(*) FROM stock_records) FROM stock_file
)
LEFT JOIN screened_feeds USING (feed)
GROUP BY feed, n_read, n_loaded
