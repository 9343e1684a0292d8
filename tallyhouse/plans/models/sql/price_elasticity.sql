-- The regression of log quantity on log price per product.
-- uses: billed_lines
SELECT product_id, count(*) AS n_lines, regr_slope(ln(quantity), ln(billed_price)) AS elasticity,
       regr_intercept(ln(quantity), ln(billed_price)) AS intercept
FROM billed_lines
WHERE n_prices = 1 AND quantity > 0 AND billed_price > 0
GROUP BY product_id
HAVING count(*) >= 30 AND count(DISTINCT billed_price) > 1
