-- The settled invoices, still with their incoming totals.
-- uses: settle_invoices
SELECT s.* REPLACE (i.total_amount AS total_amount) FROM settle_invoices s JOIN priced_invoices i USING (invoice_id)
