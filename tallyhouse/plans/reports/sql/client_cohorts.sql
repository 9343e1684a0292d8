-- Buyers and revenue by month of first purchase and months since.
-- uses: settle_invoices
SELECT *, n_clients / first(n_clients) OVER (PARTITION BY cohort_month ORDER BY months_since) AS retention
FROM (
    SELECT CAST(date_trunc('month', first_date) AS DATE) AS cohort_month,
           CAST(date_diff('month', first_date, invoice_date) AS INTEGER) AS months_since,
           count(DISTINCT client_id) AS n_clients, sum(total_amount) AS net_amount
    FROM (
        SELECT *, min(invoice_date) OVER (PARTITION BY client_id) AS first_date
        FROM settle_invoices WHERE invoice_date IS NOT NULL AND client_id IS NOT NULL
    )
    GROUP BY ALL
)
