-- The nearest rule with a higher percentage than each invoice reached.
-- uses: best_discounts
SELECT invoice_id, amount, current_pct, d.discount_id AS next_discount_id, pct AS next_pct,
       CAST(min_amount - amount AS DECIMAL(18, 2)) AS gap
FROM (
    SELECT invoice_id, i.amount, invoice_date, CAST(coalesce(max(pct), 0) AS DECIMAL(5, 2)) AS current_pct
    FROM priced_invoices i LEFT JOIN best_discounts USING (invoice_id) GROUP BY ALL
)
JOIN discounts d ON min_amount > amount AND pct > current_pct AND invoice_date >= start_date
                AND (end_date IS NULL OR invoice_date <= end_date)
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY min_amount, pct DESC, d.discount_id) = 1
