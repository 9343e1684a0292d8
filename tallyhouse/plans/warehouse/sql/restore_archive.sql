-- Where each stored sales row lies once the years before 2024 are archived and the sales since July 2022 brought back.
-- A row stays away if it would leave at both cutoffs, and is restored if it would leave only at the later one.
-- uses: stored_sales
WITH cutoffs(day) AS (VALUES (DATE '2022-07-01'), (DATE '2024-01-01')),
stored_prices AS (
    SELECT * FROM prices WHERE price_id IN (SELECT row_id FROM stored_sales WHERE table_name = 'price')
), moves(table_name, row_id) AS (
    SELECT table_name, row_id FROM stored_sales JOIN cutoffs ON invoice_date < day
    UNION ALL
    SELECT 'price', price_id FROM stored_prices p JOIN cutoffs ON effective_date < day
    WHERE EXISTS (FROM stored_prices later WHERE later.product_id = p.product_id
                  AND later.effective_date > p.effective_date AND later.effective_date <= day)
    UNION ALL
    SELECT 'discount', discount_id FROM discounts d JOIN cutoffs ON end_date < day
    WHERE NOT EXISTS (FROM stored_sales s WHERE s.discount_id = d.discount_id AND invoice_date >= day)
)
SELECT table_name, row_id, if(n_moves = 2, 'archive', 'warehouse') AS place, total_amount,
       n_moves IS NOT DISTINCT FROM 1 AS restored
FROM stored_sales LEFT JOIN (SELECT *, count(*) AS n_moves FROM moves GROUP BY ALL) USING (table_name, row_id)
