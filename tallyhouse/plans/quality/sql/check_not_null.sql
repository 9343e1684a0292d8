-- Required values that are missing.
-- uses: read_clients_xml
SELECT table_name, row_ref, column_name, count(*) AS n_rows
FROM (
    SELECT 'invoice' AS table_name, CAST(invoice_id AS VARCHAR) AS row_ref,
           unnest(['employee_id', 'client_id', 'invoice_date']) AS column_name,
           unnest([employee_id IS NULL, client_id IS NULL, invoice_date IS NULL]) AS missing
    FROM invoices
    UNION ALL
    SELECT 'invoice_line', line_id, unnest(['invoice_id', 'product_id', 'quantity']),
           unnest([invoice_id IS NULL, product_id IS NULL, quantity IS NULL])
    FROM invoice_lines
    UNION ALL
    SELECT 'price', price_id, unnest(['product_id', 'effective_date', 'unit_price']),
           unnest([product_id IS NULL, effective_date IS NULL, unit_price IS NULL])
    FROM prices
    UNION ALL
    SELECT 'discount', discount_id, 'start_date', start_date IS NULL FROM discounts
    UNION ALL
    SELECT 'client', file_name, unnest(['customer_id', 'full_name', 'birth_date', 'zipcode']),
           unnest([customer_id IS NULL, full_name IS NULL, birth_date IS NULL, zipcode IS NULL])
    FROM read_clients_xml
)
WHERE missing
GROUP BY ALL
