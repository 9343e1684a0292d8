-- Recorded stock beside units sold, per product and month.
-- uses: stock_records, sold_lines
SELECT product_id, CAST(date_trunc('month', coalesce(stock_time, invoice_date)) AS DATE) AS month,
       count(stock_time) AS n_records, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS stock_quantity,
       last(quantity ORDER BY stock_time NULLS FIRST, quantity) AS last_quantity,
       CAST(coalesce(sum(sold), 0) AS BIGINT) AS units_sold
FROM (
    SELECT product_id, stock_time, quantity FROM stock_records WHERE stock_time IS NOT NULL
    UNION ALL BY NAME
    SELECT product_id, invoice_date, quantity AS sold FROM sold_lines
)
GROUP BY ALL
