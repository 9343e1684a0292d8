-- The calendar when 2022 and 2023 are built first, later years are appended next, and earlier ones last.
-- uses: load_calendar, stored_sales
WITH arrivals AS (
    SELECT year(invoice_date) AS year, CASE WHEN year > 2023 THEN 2 WHEN year < 2022 THEN 3 ELSE 1 END AS batch
    FROM invoices
), covered AS (
    SELECT DISTINCT batch, min(year) OVER (ORDER BY batch) AS first_year, max(year) OVER (ORDER BY batch) AS last_year
    FROM arrivals
), days AS (
    SELECT *, (SELECT min(batch) FROM covered WHERE year(calendar_date) BETWEEN first_year AND last_year) AS batch
    FROM load_calendar
)
SELECT calendar_date, row_number() OVER (ORDER BY batch, calendar_date) AS date_id,
       days.* EXCLUDE (calendar_date, date_id),
       coalesce(n_invoices, 0) AS n_invoices, coalesce(net_amount, 0)::DECIMAL(38, 6) AS net_amount
FROM days LEFT JOIN (
    SELECT invoice_date, count(*) AS n_invoices, sum(total_amount) AS net_amount
    FROM stored_sales WHERE table_name = 'invoice' GROUP BY invoice_date
) ON invoice_date = calendar_date
