-- Invoices settled on figures they came with: those without a priced line, and those that
-- qualify for no rule and still have a discount or a discounted amount.
-- uses: settle_invoices
SELECT invoice_id,
       CASE WHEN a.amount IS NULL THEN 'escaped_purge'
            WHEN discount_id IS NOT NULL THEN 'stale_discount'
            ELSE 'stale_discounted_amount' END AS finding,
       discount_id AS carried_discount_id, total_amount AS carried_total,
       CAST(a.amount AS DECIMAL(28, 6)) AS clean_total
FROM settle_invoices LEFT JOIN invoice_amounts a USING (invoice_id)
WHERE a.amount IS NULL
   OR (invoice_id NOT IN (SELECT invoice_id FROM eligible_discounts)
       AND (discount_id IS NOT NULL OR discounted_amount IS NOT NULL))
