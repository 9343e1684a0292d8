-- The stock table without its generated keys, which may be given in any order.
-- uses: screened_stock
SELECT product_id, stock_time_raw, stock_time, quantity FROM screened_stock WHERE error_code IS NULL
