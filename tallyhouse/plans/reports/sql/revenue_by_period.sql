-- Revenue at four grains of time against the year before.
-- uses: settle_invoices
WITH periods AS (
    SELECT grain, CAST(year(invoice_date) AS INTEGER) AS year, CAST(period AS INTEGER) AS period,
           count(*) AS n_invoices, sum(amount) AS gross_amount, sum(total_amount) AS net_amount
    FROM (
        SELECT *, unnest(['month', 'quarter', 'half', 'year']) AS grain,
               unnest([month(invoice_date), quarter(invoice_date), if(month(invoice_date) <= 6, 1, 2), 1]) AS period
        FROM settle_invoices WHERE invoice_date IS NOT NULL
    )
    GROUP BY ALL
)
SELECT p.*, earlier.net_amount AS prior_net_amount,
       CAST(p.net_amount AS DOUBLE) / nullif(earlier.net_amount, 0) AS ratio
FROM periods p
LEFT JOIN periods earlier ON earlier.grain = p.grain AND earlier.period = p.period AND earlier.year = p.year - 1
