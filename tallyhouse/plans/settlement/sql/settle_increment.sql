-- The settled invoices against a settlement of the rows recorded before July 2024.
-- The other three figures follow from the amount, so an invoice changes exactly if that does.
-- uses: settle_invoices
SELECT invoice_id, s.amount, s.discount_id, s.discounted_amount, s.total_amount,
       CASE WHEN i.recorded_at >= TIMESTAMP '2024-07-01' OR coalesce(early.amount, i.amount) IS NULL THEN 'inserted'
            WHEN coalesce(early.amount, i.amount) = s.amount THEN 'unchanged'
            ELSE 'updated' END AS change
FROM settle_invoices s
JOIN unique_invoices i USING (invoice_id)
LEFT JOIN (
    SELECT invoice_id, sum(line_amount) AS amount
    FROM priced_lines JOIN unique_lines USING (line_id, invoice_id)
    WHERE recorded_at < TIMESTAMP '2024-07-01'
    GROUP BY invoice_id
) early USING (invoice_id)
