-- Text that is too long for its column.
-- uses: screened_employees, screened_geography, screened_products, screened_stock, client_records
SELECT table_name, file_name, column_name, value, CAST(length(value) AS INTEGER) AS n_chars, max_chars
FROM (
    SELECT 'employee' AS table_name, file_name,
           unnest(['employee_name', 'category', 'education_level', 'gender']) AS column_name,
           unnest([employee_name, category, education_level, gender]) AS value, unnest([100, 50, 50, 20]) AS max_chars
    FROM screened_employees WHERE len(f) = 7
    UNION ALL
    SELECT 'geography', file_name, unnest(['region', 'state', 'city']), unnest([region, state, city]), 50
    FROM screened_geography WHERE len(f) = 4
    UNION ALL
    SELECT 'product', file_name, unnest(['product_name', 'capacity']), unnest([product_name, capacity]), 50
    FROM screened_products WHERE len(f) = 3
    UNION ALL
    SELECT 'stock', file_name, 'stock_time_raw', stock_time_raw, 50 FROM screened_stock WHERE len(f) = 3
    UNION ALL
    SELECT 'client', file_name, 'client_name', full_name, 50 FROM client_records
)
WHERE length(value) > max_chars
