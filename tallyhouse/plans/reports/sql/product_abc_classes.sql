-- Products classed by the share of sales that the better ones hold.
-- uses: priced_lines
SELECT product_id, gross_amount, row_number() OVER best_first AS position,
       sum(gross_amount) OVER best_first AS cumulative_amount,
       CASE WHEN (cumulative_amount - gross_amount) * 5 < sum(gross_amount) OVER () * 4 THEN 'A'
            WHEN (cumulative_amount - gross_amount) * 20 < sum(gross_amount) OVER () * 19 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT product_id, sum(line_amount) AS gross_amount FROM priced_lines GROUP BY product_id)
WHERE gross_amount > 0
WINDOW best_first AS (ORDER BY gross_amount DESC, product_id)
