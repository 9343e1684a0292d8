-- Invoices with both priced and unpriced lines.
-- uses: priced_lines
SELECT invoice_id, n_priced, n_unpriced, unpriced_units, unpriced_products, amount
FROM (
    SELECT invoice_id, count(DISTINCT line_id) AS n_priced, CAST(sum(line_amount) AS DECIMAL(18, 2)) AS amount
    FROM priced_lines GROUP BY invoice_id
)
JOIN (
    SELECT invoice_id, count(*) AS n_unpriced, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS unpriced_units,
           coalesce(array_to_string(list_sort(list_distinct(list(product_id))), ','), '') AS unpriced_products
    FROM unique_lines ANTI JOIN priced_lines USING (line_id)
    GROUP BY invoice_id
) USING (invoice_id)
