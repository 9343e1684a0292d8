-- The lines of settled invoices with their client, region, product and share of the total.
-- uses: settle_invoices, billed_lines, load_clients, load_products
SELECT l.line_id, l.invoice_id, coalesce(strftime(i.invoice_date, '%Y-%m'), 'undated') AS invoice_month,
       client_type, region, l.product_id, product_name, l.quantity,
       CAST(b.gross_amount AS DECIMAL(18, 2)) AS gross_amount,
       CAST(b.gross_amount AS DOUBLE) * total_amount / nullif(amount, 0) AS net_amount
FROM unique_lines l
JOIN settle_invoices i ON i.invoice_id = l.invoice_id
LEFT JOIN billed_lines b ON b.line_id = l.line_id
LEFT JOIN load_products p ON p.product_id = l.product_id
LEFT JOIN load_clients USING (client_id)
LEFT JOIN load_geography USING (postal_code)
