-- The remaining invoices with their settled discount id and their incoming amounts after discount.
-- uses: settle_invoices
SELECT i.* REPLACE (s.discount_id AS discount_id) FROM priced_invoices i JOIN settle_invoices s USING (invoice_id)
