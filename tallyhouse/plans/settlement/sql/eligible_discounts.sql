-- Every rule that each invoice qualifies for.
-- uses: priced_invoices
SELECT invoice_id, d.discount_id, amount, pct,
       CAST(CAST(amount AS DECIMAL(24, 2)) * pct * 0.01 AS DECIMAL(28, 6)) AS saving
FROM priced_invoices i
JOIN discounts d ON amount >= min_amount AND invoice_date >= start_date
                AND (end_date IS NULL OR invoice_date <= end_date)
WHERE pct IS NOT NULL
