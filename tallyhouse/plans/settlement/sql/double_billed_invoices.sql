-- Invoices with the same client, date and sorted list of lines as another.
-- uses: sold_lines
SELECT invoice_id, min(invoice_id) OVER same_sale AS first_invoice_id, count(*) OVER same_sale AS n_copies,
       len(items) AS n_lines
FROM (
    SELECT invoice_id, client_id, invoice_date, list_sort(list([product_id, quantity])) AS items
    FROM sold_lines WHERE client_id IS NOT NULL GROUP BY ALL
)
WINDOW same_sale AS (PARTITION BY client_id, invoice_date, items)
QUALIFY n_copies > 1
