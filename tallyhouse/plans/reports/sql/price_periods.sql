-- The price history as periods.
-- uses: complete_prices
SELECT product_id, effective_date AS valid_from, lead(effective_date) OVER history - 1 AS valid_to,
       count(*) AS n_prices,
       CAST(sum(unit_price) AS DECIMAL(18, 2)) AS billed_price,
       CAST(sum(unit_price) - lag(sum(unit_price)) OVER history AS DECIMAL(18, 2)) AS price_change
FROM complete_prices
GROUP BY product_id, effective_date
WINDOW history AS (PARTITION BY product_id ORDER BY effective_date)
