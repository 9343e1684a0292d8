-- The verdict on every price, discount, invoice and line.
-- uses: unique_invoices, unique_lines, load_products, load_employees, load_clients
WITH headers AS (
    SELECT 'invoice' AS table_name, invoice_id AS row_id,
           CASE WHEN employee_id IS NULL THEN ['missing', 'employee_id']
                WHEN client_id IS NULL THEN ['missing', 'client_id']
                WHEN invoice_date IS NULL THEN ['missing', 'invoice_date']
                WHEN employee_id NOT IN (SELECT employee_id FROM load_employees) THEN ['orphan', 'employee_id']
                WHEN client_id NOT IN (SELECT client_id FROM load_clients) THEN ['orphan', 'client_id']
                WHEN discount_id IS NOT NULL
                 AND discount_id NOT IN (SELECT discount_id FROM discounts WHERE start_date IS NOT NULL)
                    THEN ['orphan', 'discount_id'] END AS error
    FROM unique_invoices
)
SELECT table_name, row_id, coalesce(error[1], 'loaded') AS outcome, error[2] AS error_column
FROM (
    SELECT * FROM headers
    UNION ALL
    SELECT 'discount', discount_id, CASE WHEN start_date IS NULL THEN ['missing', 'start_date'] END FROM discounts
    UNION ALL
    SELECT 'price', price_id,
           CASE WHEN product_id IS NULL THEN ['missing', 'product_id']
                WHEN effective_date IS NULL THEN ['missing', 'effective_date']
                WHEN unit_price IS NULL THEN ['missing', 'unit_price']
                WHEN product_id NOT IN (SELECT product_id FROM load_products) THEN ['orphan', 'product_id'] END
    FROM prices
    UNION ALL
    SELECT 'invoice_line', line_id,
           CASE WHEN invoice_id IS NULL THEN ['missing', 'invoice_id']
                WHEN product_id IS NULL THEN ['missing', 'product_id']
                WHEN quantity IS NULL THEN ['missing', 'quantity']
                WHEN invoice_id NOT IN (SELECT row_id FROM headers WHERE error IS NULL) THEN ['orphan', 'invoice_id']
                WHEN product_id NOT IN (SELECT product_id FROM load_products) THEN ['orphan', 'product_id'] END
    FROM unique_lines
)
