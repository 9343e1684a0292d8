-- Prices without a null field.
SELECT * FROM prices WHERE product_id IS NOT NULL AND effective_date IS NOT NULL AND unit_price IS NOT NULL
