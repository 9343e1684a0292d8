-- What was billed on dates with several prices, and how much of it beyond the price entered last.
-- uses: billed_lines
SELECT product_id, effective_date, p.n_prices, count(line_id) AS n_lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(gross_amount), 0) AS DECIMAL(38, 2)) AS billed_amount,
       CAST(coalesce(sum(gross_amount - quantity * last_price), 0) AS DECIMAL(38, 2)) AS excess_amount
FROM (
    SELECT product_id, effective_date, count(*) AS n_prices,
           last(unit_price ORDER BY recorded_at, price_id) AS last_price
    FROM complete_prices GROUP BY ALL HAVING count(*) > 1
) p
LEFT JOIN billed_lines USING (product_id, effective_date)
GROUP BY ALL
