-- Each branch's daily revenue with its trailing 28 days and its year to date.
-- uses: settle_invoices
WITH days AS (
    SELECT branch_id, CAST(unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM settle_invoices WHERE branch_id IS NOT NULL GROUP BY branch_id
)
SELECT *,
       sum(net_amount) OVER (PARTITION BY branch_id ORDER BY day RANGE INTERVAL 27 DAYS PRECEDING) AS net_28_days,
       sum(net_amount) OVER (PARTITION BY branch_id, year(day) ORDER BY day) AS net_year_to_date
FROM (
    SELECT d.branch_id, day, count(invoice_id) AS n_invoices, coalesce(sum(total_amount), 0) AS net_amount
    FROM days d LEFT JOIN settle_invoices i ON i.branch_id = d.branch_id AND invoice_date = day
    GROUP BY ALL
)
