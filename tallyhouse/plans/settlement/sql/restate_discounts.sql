-- A settlement under the rules known by July 2024 against one under all changes.
-- uses: priced_invoices
WITH runs(run, horizon) AS (VALUES ('old', TIMESTAMP '2024-07-01'), ('new', TIMESTAMP 'infinity')),
rules AS (
    SELECT * FROM (SELECT *, TIMESTAMP '-infinity' AS recorded_at FROM discounts UNION ALL BY NAME FROM discount_changes)
    JOIN runs ON recorded_at < horizon
    WHERE discount_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, discount_id ORDER BY recorded_at DESC, change_id DESC) = 1
), winners AS (
    SELECT run, invoice_id, first(r.discount_id ORDER BY pct DESC, r.discount_id) AS winner
    FROM priced_invoices
    JOIN rules r ON amount >= min_amount AND invoice_date BETWEEN start_date AND coalesce(end_date, DATE 'infinity')
    WHERE pct IS NOT NULL GROUP BY ALL
), settled AS (
    SELECT i.run, invoice_id, invoice_date, amount, coalesce(winner, i.discount_id) AS rule_id,
           CAST(coalesce(if(r.discount_id IS NULL, discounted_amount, amount - amount::DECIMAL(24, 2) * pct * 0.01), amount)
                AS DECIMAL(28, 6)) AS total
    FROM (FROM priced_invoices, runs) i
    LEFT JOIN winners USING (run, invoice_id)
    LEFT JOIN rules r ON r.run = i.run AND r.discount_id = coalesce(winner, i.discount_id)
)
SELECT invoice_id, a.invoice_date, a.amount, a.rule_id AS old_discount_id, b.rule_id AS new_discount_id,
       a.total AS old_total, b.total AS new_total, CAST(b.total - a.total AS DECIMAL(28, 6)) AS difference
FROM settled a JOIN settled b USING (invoice_id)
WHERE a.run = 'old' AND b.run = 'new' AND (a.rule_id IS DISTINCT FROM b.rule_id OR a.total != b.total)
