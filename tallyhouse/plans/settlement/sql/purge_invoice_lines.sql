-- The lines that settlement leaves.
-- uses: unique_lines, purged_invoices
SELECT line_id, invoice_id, product_id, quantity FROM unique_lines ANTI JOIN purged_invoices USING (invoice_id)
