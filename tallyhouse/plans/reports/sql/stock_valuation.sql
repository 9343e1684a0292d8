-- Stock records valued at the prices in force, per product and month.
-- uses: stock_records, price_periods
SELECT s.product_id, CAST(date_trunc('month', stock_time) AS DATE) AS month, count(*) AS n_records,
       CAST(sum(s.quantity) AS BIGINT) AS quantity, count(*) - count(billed_price) AS n_unpriced,
       sum(CAST(s.quantity AS DECIMAL(20, 0)) * billed_price) AS stock_value
FROM stock_records s
ASOF LEFT JOIN price_periods p ON s.product_id = p.product_id AND CAST(stock_time AS DATE) >= valid_from
WHERE stock_time IS NOT NULL
GROUP BY ALL
