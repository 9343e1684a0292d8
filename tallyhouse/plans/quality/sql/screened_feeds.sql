-- The data lines of the four delimited feeds, with their first error and whether their key was loaded.
-- uses: load_employees, load_geography, load_products, screened_stock
SELECT 'employee_file' AS feed, file_name, line_no, raw_line, error_code, error_column,
       employee_id IN (SELECT employee_id FROM load_employees) AS key_loaded
FROM screened_employees
UNION ALL
SELECT 'region_file', file_name, line_no, raw_line, error_code, error_column,
       postal_code IN (SELECT postal_code FROM load_geography)
FROM screened_geography
UNION ALL
SELECT 'product_file', file_name, line_no, raw_line, error_code, error_column,
       product_id IN (SELECT product_id FROM load_products)
FROM screened_products
UNION ALL
SELECT 'stock_file', file_name, line_no, raw_line, error_code, error_column, true FROM screened_stock
