-- The days of all years from the first invoice to the last.
SELECT row_number() OVER (ORDER BY d) AS date_id, CAST(d AS DATE) AS calendar_date,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year, CAST(isodow(d) AS INTEGER) AS day_of_week,
       dayname(d) AS weekday_name, CAST(quarter(d) AS INTEGER) AS quarter, if(month(d) <= 6, 1, 2) AS half_year
FROM (
    SELECT unnest(generate_series(
        make_date(year(min(invoice_date)), 1, 1), make_date(year(max(invoice_date)), 12, 31), INTERVAL 1 DAY
    )) AS d
    FROM invoices
)
