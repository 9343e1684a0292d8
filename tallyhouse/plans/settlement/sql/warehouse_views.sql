-- The four settlement views side by side.
-- uses: invoice_totals, invoice_amounts, best_discounts, discounted_amounts
SELECT t.invoice_id, a.amount AS line_amount,
       (SELECT count(*) FROM best_discounts b WHERE b.invoice_id = t.invoice_id) AS n_best_rules,
       d.discounted_amount, t.total_amount
FROM invoice_totals t
LEFT JOIN invoice_amounts a USING (invoice_id)
LEFT JOIN discounted_amounts d USING (invoice_id)
