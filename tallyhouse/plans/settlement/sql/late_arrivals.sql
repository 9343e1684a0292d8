-- The days from each month's invoices to their last recorded row.
-- uses: unique_invoices
SELECT month, count(*) AS n_invoices, count(*) FILTER (delay > 0) AS n_late,
       count(*) FILTER (completed_on > last_day(month)) AS n_after_month,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_days, max(delay) AS max_days
FROM (
    SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
           CAST(greatest(i.recorded_at, max(l.recorded_at)) AS DATE) AS completed_on,
           CAST(completed_on - invoice_date AS INTEGER) AS delay
    FROM unique_invoices i LEFT JOIN invoice_lines l USING (invoice_id)
    WHERE invoice_date IS NOT NULL
    GROUP BY invoice_id, invoice_date, i.recorded_at
)
GROUP BY month
