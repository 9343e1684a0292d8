-- Each priced line once, with the sum over its prices.
-- uses: priced_lines
SELECT line_id, invoice_id, product_id, invoice_date, effective_date, quantity,
       count(*) AS n_prices, sum(unit_price) AS billed_price, sum(line_amount) AS gross_amount
FROM priced_lines
GROUP BY ALL
