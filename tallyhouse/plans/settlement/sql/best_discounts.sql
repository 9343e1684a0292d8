-- Each invoice's eligible rules with the highest percentage.
-- uses: eligible_discounts
SELECT invoice_id, discount_id, amount, pct, count(*) OVER (PARTITION BY invoice_id) AS n_tied
FROM eligible_discounts
JOIN (SELECT invoice_id, max(pct) AS pct FROM eligible_discounts GROUP BY invoice_id) USING (invoice_id, pct)
