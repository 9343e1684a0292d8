-- Each product's yearly growth as a volume factor and a price factor.
-- uses: billed_lines
WITH years AS (
    SELECT product_id, CAST(year(invoice_date) AS INTEGER) AS year, CAST(sum(quantity) AS BIGINT) AS units,
           sum(b.gross_amount) AS gross_amount
    FROM billed_lines b GROUP BY ALL HAVING sum(quantity) > 0 AND sum(b.gross_amount) > 0
)
SELECT y.*, y.units / earlier.units AS volume_factor,
       (CAST(y.gross_amount AS DOUBLE) / y.units) / (CAST(earlier.gross_amount AS DOUBLE) / earlier.units)
            AS price_factor
FROM years y JOIN years earlier ON earlier.product_id = y.product_id AND earlier.year = y.year - 1
