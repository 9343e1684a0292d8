-- Yearly revenue per employee, ranked within the staff category.
-- uses: settle_invoices, load_employees
SELECT *, CAST(rank() OVER (PARTITION BY year, category ORDER BY net_amount DESC) AS INTEGER) AS sales_rank
FROM (
    SELECT CAST(year(invoice_date) AS INTEGER) AS year, employee_id, category, count(*) AS n_invoices,
           count(DISTINCT client_id) AS n_clients, sum(total_amount) AS net_amount,
           sum(amount - total_amount) AS discount_given
    FROM settle_invoices JOIN load_employees USING (employee_id)
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
)
