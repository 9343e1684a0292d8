-- The invoices that survive the purge, with their gross amounts.
-- uses: unique_invoices, invoice_amounts
SELECT invoice_id, employee_id, client_id, branch_id, coalesce(a.amount, i.amount) AS amount,
       discount_id, discounted_amount, total_amount, invoice_date
FROM unique_invoices i LEFT JOIN invoice_amounts a USING (invoice_id)
WHERE a.amount IS NOT NULL OR i.amount IS NOT NULL
