-- Each line beside every price on its product's latest price date up to the invoice date.
-- uses: sold_lines, complete_prices
SELECT line_id, price_id, invoice_id, l.product_id, invoice_date, p.effective_date, quantity, unit_price,
       CAST(CAST(quantity AS DECIMAL(20, 0)) * unit_price AS DECIMAL(18, 2)) AS line_amount
FROM sold_lines l
ASOF JOIN (SELECT DISTINCT product_id, effective_date FROM complete_prices) d
    ON l.product_id = d.product_id AND l.invoice_date >= d.effective_date
JOIN complete_prices p ON p.product_id = d.product_id AND p.effective_date = d.effective_date
