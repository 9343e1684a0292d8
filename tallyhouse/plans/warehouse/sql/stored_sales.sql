-- Every sales row of a built warehouse; an invoice has its date, rule and total. Settlement sees only loaded rows: an
-- invoice's loaded lines are those of catalogued products, and the prices and rules that can apply are all loaded.
-- uses: load_sales, priced_lines
WITH loaded AS (SELECT table_name, row_id FROM load_sales WHERE outcome = 'loaded'),
priced AS (
    SELECT i.* REPLACE (coalesce(a.amount, i.amount) AS amount)
    FROM unique_invoices i
    LEFT JOIN (
        SELECT invoice_id, CAST(sum(line_amount) AS DECIMAL(24, 2)) AS amount
        FROM priced_lines SEMI JOIN load_products USING (product_id) GROUP BY invoice_id
    ) a USING (invoice_id)
    WHERE invoice_id IN (SELECT row_id FROM loaded WHERE table_name = 'invoice')
         AND coalesce(a.amount, i.amount) IS NOT NULL
),
chosen AS (
    SELECT i.* REPLACE (coalesce(d.discount_id, i.discount_id) AS discount_id)
    FROM priced i
    LEFT JOIN discounts d ON pct IS NOT NULL AND amount >= min_amount AND invoice_date >= start_date
                         AND invoice_date <= coalesce(end_date, DATE 'infinity')
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY pct DESC, d.discount_id) = 1
)
SELECT 'invoice' AS table_name, invoice_id AS row_id, invoice_date, c.discount_id,
       coalesce(if(d.discount_id IS NULL, discounted_amount, amount - amount * pct * 0.01), amount)::DECIMAL(28, 6)
           AS total_amount
FROM chosen c LEFT JOIN discounts d ON d.discount_id = c.discount_id
UNION ALL BY NAME
SELECT 'invoice_line' AS table_name, line_id AS row_id, invoice_date FROM unique_lines JOIN priced USING (invoice_id)
WHERE line_id IN (SELECT row_id FROM loaded WHERE table_name = 'invoice_line')
UNION ALL BY NAME
SELECT * FROM loaded WHERE table_name IN ('price', 'discount')
