-- Revenue per holiday, business day and weekend day.
-- uses: settle_invoices, load_calendar
SELECT CAST(year(calendar_date) AS INTEGER) AS year,
       CASE WHEN is_holiday THEN 'holiday' WHEN is_business_day THEN 'business' ELSE 'weekend' END AS day_kind,
       count(DISTINCT calendar_date) AS n_days, count(invoice_id) AS n_invoices,
       coalesce(sum(total_amount), 0) AS net_amount, CAST(net_amount AS DOUBLE) / n_days AS net_per_day
FROM load_calendar LEFT JOIN settle_invoices ON invoice_date = calendar_date
GROUP BY 1, 2
