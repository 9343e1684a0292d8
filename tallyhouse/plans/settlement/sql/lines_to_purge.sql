-- The lines that settlement deletes.
-- uses: purged_invoices
SELECT line_id, invoice_id, product_id, quantity FROM unique_lines SEMI JOIN purged_invoices USING (invoice_id)
