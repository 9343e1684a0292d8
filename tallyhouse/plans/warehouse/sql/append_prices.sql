-- The prices that meet the constraints of the price table.
-- uses: complete_prices, load_products
SELECT price_id, product_id, effective_date, unit_price FROM complete_prices SEMI JOIN load_products USING (product_id)
