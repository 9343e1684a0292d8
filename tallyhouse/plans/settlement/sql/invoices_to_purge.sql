-- The invoices that settlement deletes, and why.
-- uses: purged_invoices
SELECT invoice_id, client_id, invoice_date, if(count(line_id) = 0, 'purged_no_lines', 'purged_no_price') AS outcome,
       count(line_id) AS n_lines
FROM purged_invoices LEFT JOIN unique_lines USING (invoice_id)
GROUP BY invoice_id, client_id, invoice_date
