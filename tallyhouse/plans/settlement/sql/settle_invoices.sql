-- The settled invoice table.
-- uses: priced_invoices, best_discounts
SELECT invoice_id, employee_id, client_id, branch_id, amount, rule_id AS discount_id, reduced AS discounted_amount,
       CAST(coalesce(reduced, amount) AS DECIMAL(28, 6)) AS total_amount, invoice_date
FROM (
    SELECT i.*, coalesce(winner, i.discount_id) AS rule_id,
           CASE WHEN d.discount_id IS NULL THEN i.discounted_amount
                ELSE CAST(amount - CAST(amount AS DECIMAL(24, 2)) * pct * 0.01 AS DECIMAL(28, 6)) END AS reduced
    FROM priced_invoices i
    LEFT JOIN (SELECT invoice_id, min(discount_id) AS winner FROM best_discounts GROUP BY invoice_id) USING (invoice_id)
    LEFT JOIN discounts d ON d.discount_id = coalesce(winner, i.discount_id)
)
