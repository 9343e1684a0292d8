-- Where each stored sales row lies once the years before 2023 are archived.
-- uses: stored_sales
WITH stored_prices AS (
    SELECT * FROM prices WHERE price_id IN (SELECT row_id FROM stored_sales WHERE table_name = 'price')
), moved(table_name, row_id) AS (
    SELECT table_name, row_id FROM stored_sales WHERE invoice_date < DATE '2023-01-01'
    UNION ALL
    SELECT 'price', price_id FROM stored_prices p
    WHERE EXISTS (FROM stored_prices later WHERE later.product_id = p.product_id
                  AND later.effective_date > p.effective_date AND later.effective_date <= DATE '2023-01-01')
    UNION ALL
    SELECT 'discount', discount_id FROM discounts d
    WHERE end_date < DATE '2023-01-01'
      AND NOT EXISTS (FROM stored_sales s WHERE s.discount_id = d.discount_id AND invoice_date >= DATE '2023-01-01')
)
SELECT table_name, row_id, if(moved.row_id IS NULL, 'warehouse', 'archive') AS place, total_amount
FROM stored_sales LEFT JOIN moved USING (table_name, row_id)
