-- Revenue by client type and decade of age on the day of sale.
-- uses: settle_invoices, load_clients
SELECT CAST(year(invoice_date) AS INTEGER) AS year, client_type,
       CAST(if(invoice_date < birth_date, -1, years // 10 * 10) AS INTEGER) AS age_band,
       count(*) AS n_invoices, count(DISTINCT client_id) AS n_clients, sum(total_amount) AS net_amount
FROM (
    SELECT *, year(invoice_date) - year(birth_date)
              - if(strftime(invoice_date, '%m%d') < strftime(birth_date, '%m%d'), 1, 0) AS years
    FROM settle_invoices JOIN load_clients USING (client_id)
    WHERE invoice_date IS NOT NULL
)
GROUP BY ALL
