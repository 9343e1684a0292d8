-- Lines without a null field whose invoice is known and dated.
-- uses: unique_invoices, unique_lines
SELECT line_id, invoice_id, product_id, quantity, invoice_date, client_id
FROM unique_lines JOIN unique_invoices USING (invoice_id)
WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND invoice_date IS NOT NULL
