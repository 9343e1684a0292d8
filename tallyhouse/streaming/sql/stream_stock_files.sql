-- Stock figures per product and week.
-- uses: stock_records
SELECT product_id, CAST(date_trunc('week', stock_time) AS DATE) AS week_start, count(*) AS n_records,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, min(quantity) AS min_quantity, max(quantity) AS max_quantity,
       max(stock_time) AS last_time
FROM stock_records
WHERE stock_time IS NOT NULL
GROUP BY ALL
