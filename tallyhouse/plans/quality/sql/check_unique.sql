-- Keys that occur more than once, with the number of distinct rows among them.
-- uses: screened_employees, screened_geography, screened_products, valid_clients
SELECT table_name, key_value, count(*) AS n_rows, count(DISTINCT version) AS n_versions
FROM (
    SELECT 'invoice' AS table_name, CAST(invoice_id AS VARCHAR) AS key_value, CAST(invoices AS VARCHAR) AS version
    FROM invoices
    UNION ALL
    SELECT 'invoice_line', line_id, CAST(invoice_lines AS VARCHAR) FROM invoice_lines
    UNION ALL
    SELECT 'price', product_id || '/' || effective_date, CAST([unit_price] AS VARCHAR) FROM prices
    UNION ALL
    SELECT 'employee', employee_id,
           concat_ws(';', employee_name, category, hire_date, birth_date, education_level, gender)
    FROM screened_employees WHERE error_code IS NULL
    UNION ALL
    SELECT 'geography', postal_code, concat_ws('|', region, state, city)
    FROM screened_geography WHERE error_code IS NULL
    UNION ALL
    SELECT 'product', product_id, concat_ws('|', product_name, capacity) FROM screened_products WHERE error_code IS NULL
    UNION ALL
    SELECT 'client', client_id, concat_ws('|', birth_date, client_type, postal_code, client_name) FROM valid_clients
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
