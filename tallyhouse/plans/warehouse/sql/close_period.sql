-- A whole settlement at the end of every month in which anything happened, and the differences between them.
-- uses: unique_invoices, unique_lines, complete_prices
WITH months AS (
    SELECT DISTINCT date_trunc('month', day)::DATE AS month, month + INTERVAL 1 MONTH AS horizon
    FROM (
        SELECT invoice_date FROM invoices UNION SELECT recorded_at FROM invoices UNION SELECT recorded_at FROM invoice_lines
        UNION SELECT recorded_at FROM prices UNION SELECT recorded_at FROM discount_changes
    ) days(day)
), headers AS (
    SELECT * FROM unique_invoices JOIN months ON recorded_at < horizon AND invoice_date < horizon
), sums AS (
    SELECT l.month, invoice_id, sum(quantity * billed) AS line_sum
    FROM (
        SELECT month, invoice_id, invoice_date, product_id, quantity
        FROM unique_lines l JOIN headers USING (invoice_id) WHERE l.recorded_at < horizon
    ) l
    ASOF JOIN (
        SELECT month, product_id, effective_date, sum(unit_price) AS billed
        FROM complete_prices JOIN months ON recorded_at < horizon GROUP BY ALL
    ) p ON l.month = p.month AND l.product_id = p.product_id AND invoice_date >= effective_date
    GROUP BY ALL
), kept AS (
    SELECT *, coalesce(line_sum, amount)::DECIMAL(24, 2) AS gross
    FROM headers LEFT JOIN sums USING (month, invoice_id) WHERE gross IS NOT NULL
), rules AS (
    SELECT * FROM (SELECT *, TIMESTAMP '-infinity' AS recorded_at FROM discounts UNION ALL BY NAME FROM discount_changes)
    JOIN months ON recorded_at < horizon
    WHERE discount_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month, discount_id ORDER BY recorded_at DESC, change_id DESC) = 1
), winners AS (
    SELECT month, invoice_id, first(r.discount_id ORDER BY pct DESC, r.discount_id) AS winner
    FROM kept JOIN rules r USING (month)
    WHERE pct IS NOT NULL AND gross >= min_amount
      AND invoice_date BETWEEN start_date AND coalesce(end_date, DATE 'infinity')
    GROUP BY ALL
), settled AS (
    SELECT invoice_id, k.month AS posting_month, date_trunc('month', invoice_date)::DATE AS invoice_month, gross,
           coalesce(if(r.discount_id IS NULL, discounted_amount, gross - gross * pct * 0.01), gross)::DECIMAL(28, 6) AS total
    FROM kept k LEFT JOIN winners USING (month, invoice_id)
    LEFT JOIN rules r ON r.month = k.month AND r.discount_id = coalesce(winner, k.discount_id)
)
SELECT invoice_id, posting_month, invoice_month,
       CASE WHEN posting_month = invoice_month THEN 'sale' WHEN row_number() OVER earlier = 1 THEN 'late_sale'
            ELSE 'correction' END AS kind,
       (gross - lag(gross, 1, 0) OVER earlier)::DECIMAL(18, 2) AS amount_posted,
       (total - lag(total, 1, 0) OVER earlier)::DECIMAL(28, 6) AS total_posted
FROM settled
WINDOW earlier AS (PARTITION BY invoice_id ORDER BY posting_month)
QUALIFY kind != 'correction' OR amount_posted != 0 OR total_posted != 0
