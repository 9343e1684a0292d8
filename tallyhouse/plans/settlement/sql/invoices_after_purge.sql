-- The invoices that have an amount after pricing.
-- uses: invoices_after_pricing
SELECT * FROM invoices_after_pricing WHERE amount IS NOT NULL
