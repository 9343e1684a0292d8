-- All invoices, with the sum of their priced lines where there is one.
-- uses: invoice_amounts
SELECT i.* EXCLUDE (recorded_at) REPLACE (coalesce(a.amount, i.amount) AS amount)
FROM unique_invoices i LEFT JOIN invoice_amounts a USING (invoice_id)
