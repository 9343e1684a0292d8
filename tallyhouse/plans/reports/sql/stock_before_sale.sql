-- Each sold line with its product's latest stock record up to the end of the day of sale.
-- uses: stock_records, sold_lines
SELECT line_id, l.product_id, invoice_date, stock_time, stock_quantity,
       CAST(invoice_date - CAST(stock_time AS DATE) AS INTEGER) AS age_days
FROM sold_lines l
ASOF LEFT JOIN (
    SELECT product_id, stock_time, max(quantity) AS stock_quantity
    FROM stock_records WHERE stock_time IS NOT NULL GROUP BY ALL
) s ON l.product_id = s.product_id AND CAST(invoice_date + 1 AS TIMESTAMP) > stock_time
