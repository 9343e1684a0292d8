-- The figures that settlement fills, whatever the order of arrival.
-- uses: settle_invoices
SELECT invoice_id, amount, discount_id, discounted_amount, total_amount FROM settle_invoices
