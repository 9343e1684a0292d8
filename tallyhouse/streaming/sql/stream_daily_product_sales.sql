-- Sales per product and invoice date.
-- uses: billed_lines
SELECT l.product_id, l.invoice_date, count(*) AS n_lines, CAST(sum(l.quantity) AS BIGINT) AS units,
       count(*) - count(b.gross_amount) AS n_unpriced, coalesce(sum(b.gross_amount), 0) AS gross_amount
FROM sold_lines l LEFT JOIN billed_lines b USING (line_id)
GROUP BY ALL
