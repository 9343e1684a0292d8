-- Invoices and their lines per year and outcome of the purge.
-- uses: invoice_amounts
SELECT CAST(coalesce(year(invoice_date), 0) AS INTEGER) AS year,
       CASE WHEN a.amount IS NOT NULL THEN 'kept'
            WHEN i.amount IS NOT NULL THEN 'kept_incoming_amount'
            WHEN n IS NULL THEN 'purged_no_lines'
            ELSE 'purged_no_price' END AS outcome,
       count(*) AS n_invoices, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_lines
FROM unique_invoices i
LEFT JOIN invoice_amounts a USING (invoice_id)
LEFT JOIN (SELECT invoice_id, count(*) AS n FROM unique_lines GROUP BY invoice_id) USING (invoice_id)
GROUP BY ALL
