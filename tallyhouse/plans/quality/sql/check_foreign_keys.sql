-- Child values without a parent.
-- uses: load_employees, load_clients, load_products
SELECT relation, missing_key, count(*) AS n_rows
FROM (
    SELECT 'invoice.employee_id' AS relation, 'employee' AS parent, employee_id AS missing_key FROM invoices
    UNION ALL SELECT 'invoice.client_id', 'client', client_id FROM invoices
    UNION ALL SELECT 'invoice.discount_id', 'discount', discount_id FROM invoices
    UNION ALL SELECT 'invoice_line.invoice_id', 'invoice', invoice_id FROM invoice_lines
    UNION ALL SELECT 'invoice_line.product_id', 'product', product_id FROM invoice_lines
    UNION ALL SELECT 'price.product_id', 'product', product_id FROM prices
    UNION ALL SELECT 'stock.product_id', 'product',
                     TRY_CAST(regexp_extract(content, '^ *([0-9]{1,18}) *(\t|$)', 1) AS BIGINT) FROM stock_file
    UNION ALL SELECT 'client.postal_code', 'geography',
                     TRY_CAST(regexp_extract(zipcode, '^[0-9]{1,18}$') AS BIGINT) FROM client_records
)
ANTI JOIN (
    SELECT 'employee' AS parent, employee_id AS missing_key FROM load_employees
    UNION ALL SELECT 'client', client_id FROM load_clients
    UNION ALL SELECT 'discount', discount_id FROM discounts
    UNION ALL SELECT 'invoice', invoice_id FROM invoices
    UNION ALL SELECT 'product', product_id FROM load_products
    UNION ALL SELECT 'geography', postal_code FROM load_geography
) USING (parent, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
