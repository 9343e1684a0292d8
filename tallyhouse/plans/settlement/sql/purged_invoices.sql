-- The invoices that are left without an amount.
-- uses: unique_invoices, priced_invoices
SELECT * FROM unique_invoices ANTI JOIN priced_invoices USING (invoice_id)
