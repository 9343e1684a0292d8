-- The verdicts on the sales rows known by July 2024 and on all of them, for the rows that fail either time.
-- uses: unique_invoices, unique_lines, load_products, load_employees, upsert_clients
WITH runs(run, horizon) AS (VALUES (1, TIMESTAMP '2024-07-01'), (2, TIMESTAMP 'infinity')),
headers AS (
    SELECT run, 'invoice' AS table_name, invoice_id AS row_id,
           CASE WHEN employee_id IS NULL THEN ['missing', 'employee_id']
                WHEN client_id IS NULL THEN ['missing', 'client_id']
                WHEN invoice_date IS NULL THEN ['missing', 'invoice_date']
                WHEN employee_id NOT IN (SELECT employee_id FROM load_employees)
                    THEN ['orphan', 'employee_id', employee_id::VARCHAR]
                WHEN first_seen IS NULL OR first_seen >= horizon THEN ['orphan', 'client_id', client_id::VARCHAR]
                WHEN discount_id NOT IN (SELECT discount_id FROM discounts WHERE start_date IS NOT NULL)
                 AND discount_id IS NOT NULL THEN ['orphan', 'discount_id', discount_id::VARCHAR] END AS error
    FROM unique_invoices LEFT JOIN upsert_clients USING (client_id) JOIN runs ON recorded_at < horizon
), verdicts AS (
    SELECT * FROM headers
    UNION ALL
    SELECT run, 'discount', discount_id, if(start_date IS NULL, ['missing', 'start_date'], NULL) FROM discounts, runs
    UNION ALL
    SELECT run, 'price', price_id,
           CASE WHEN product_id IS NULL THEN ['missing', 'product_id']
                WHEN effective_date IS NULL THEN ['missing', 'effective_date']
                WHEN unit_price IS NULL THEN ['missing', 'unit_price']
                WHEN product_id NOT IN (SELECT product_id FROM load_products)
                    THEN ['orphan', 'product_id', product_id::VARCHAR] END
    FROM prices JOIN runs ON recorded_at < horizon
    UNION ALL
    SELECT runs.run, 'invoice_line', line_id,
           CASE WHEN invoice_id IS NULL THEN ['missing', 'invoice_id']
                WHEN product_id IS NULL THEN ['missing', 'product_id']
                WHEN quantity IS NULL THEN ['missing', 'quantity']
                WHEN h.row_id IS NULL OR h.error IS NOT NULL THEN ['orphan', 'invoice_id', invoice_id::VARCHAR]
                WHEN product_id NOT IN (SELECT product_id FROM load_products)
                    THEN ['orphan', 'product_id', product_id::VARCHAR] END
    FROM unique_lines JOIN runs ON recorded_at < horizon LEFT JOIN headers h ON h.run = runs.run AND h.row_id = invoice_id
)
SELECT table_name, row_id, early.error[1] AS first_outcome, early.error[2] AS first_error_column,
       coalesce(late.error[1], 'loaded') AS outcome, late.error[2] AS error_column, late.error[3]::BIGINT AS missing_key
FROM (SELECT * FROM verdicts WHERE run = 2) late
LEFT JOIN (SELECT * FROM verdicts WHERE run = 1) early USING (table_name, row_id)
WHERE early.error IS NOT NULL OR late.error IS NOT NULL
