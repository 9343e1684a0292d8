-- The amount after discount of the settled invoices whose discount names a rule.
-- uses: settle_invoices
SELECT invoice_id, amount, discount_id, discounted_amount FROM settle_invoices SEMI JOIN discounts USING (discount_id)
