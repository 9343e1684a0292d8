-- The price dates on either side of each product's days of sale.
-- uses: sold_lines, complete_prices
SELECT s.product_id, invoice_date, n_lines, earlier.effective_date,
       CAST(invoice_date - earlier.effective_date AS INTEGER) AS age_days, later.effective_date AS next_date
FROM (SELECT product_id, invoice_date, count(*) AS n_lines FROM sold_lines GROUP BY ALL) s
ASOF LEFT JOIN complete_prices earlier ON s.product_id = earlier.product_id AND invoice_date >= earlier.effective_date
ASOF LEFT JOIN complete_prices later ON s.product_id = later.product_id AND invoice_date < later.effective_date
