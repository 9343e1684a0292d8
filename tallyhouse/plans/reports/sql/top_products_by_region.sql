-- The ten products with the highest gross sales per region and year.
-- uses: priced_lines, load_clients
SELECT region, year,
       CAST(row_number() OVER (PARTITION BY region, year ORDER BY gross_amount DESC, product_id) AS INTEGER)
            AS position,
       product_id, gross_amount, n_invoices
FROM (
    SELECT coalesce(g.region, '(unknown)') AS region, CAST(year(l.invoice_date) AS INTEGER) AS year, product_id,
           sum(line_amount) AS gross_amount, count(DISTINCT invoice_id) AS n_invoices
    FROM priced_lines l
    JOIN unique_invoices USING (invoice_id)
    LEFT JOIN load_clients USING (client_id)
    LEFT JOIN load_geography g USING (postal_code)
    GROUP BY ALL
)
QUALIFY position <= 10
