-- Invoices before July 2024 whose amount differs between the prices known then and all prices.
-- uses: invoice_amounts
SELECT invoice_id, invoice_date, closed.amount AS old_amount, restated.amount AS new_amount,
       CAST(coalesce(restated.amount, 0) - coalesce(closed.amount, 0) AS DECIMAL(18, 2)) AS difference
FROM unique_invoices
LEFT JOIN invoice_amounts restated USING (invoice_id)
LEFT JOIN (
    SELECT invoice_id, CAST(sum(quantity * charge) AS DECIMAL(18, 2)) AS amount
    FROM sold_lines l
    ASOF JOIN (
        SELECT product_id, effective_date, sum(unit_price) AS charge
        FROM complete_prices WHERE recorded_at < TIMESTAMP '2024-07-01' GROUP BY ALL
    ) p ON l.product_id = p.product_id AND l.invoice_date >= p.effective_date
    GROUP BY invoice_id
) closed USING (invoice_id)
WHERE invoice_date < DATE '2024-07-01' AND closed.amount IS DISTINCT FROM restated.amount
