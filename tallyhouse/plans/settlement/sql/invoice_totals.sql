-- What each settled invoice comes to.
-- uses: settle_invoices
SELECT invoice_id, total_amount FROM settle_invoices
