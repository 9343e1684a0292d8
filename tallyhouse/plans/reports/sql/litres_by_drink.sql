-- Units, litres and gross sales per drink and quarter.
-- uses: billed_lines, load_products
SELECT coalesce(p.product_name, '(unknown)') AS product_name, CAST(year(invoice_date) AS INTEGER) AS year,
       CAST(quarter(invoice_date) AS INTEGER) AS quarter, CAST(sum(quantity) AS BIGINT) AS units,
       sum(CAST(quantity AS DECIMAL(20, 0)) * p.litres) AS litres,
       CAST(coalesce(sum(quantity) FILTER (p.litres IS NULL), 0) AS BIGINT) AS unsized_units,
       sum(b.gross_amount) AS gross_amount
FROM billed_lines b LEFT JOIN load_products p USING (product_id)
GROUP BY ALL
