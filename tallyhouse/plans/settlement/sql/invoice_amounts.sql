-- The gross amount of each invoice that has a priced line.
-- uses: priced_lines
SELECT invoice_id, CAST(sum(line_amount) AS DECIMAL(18, 2)) AS amount FROM priced_lines GROUP BY invoice_id
