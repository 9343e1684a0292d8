-- The loaded sales recorded before July 2024 are settled; the survivors are settled again with the later ones.
-- An early line whose header came late stays in quarantine.
-- uses: load_sales, priced_lines
WITH headers AS (
    SELECT * FROM unique_invoices
    WHERE invoice_id IN (SELECT row_id FROM load_sales WHERE table_name = 'invoice' AND outcome = 'loaded')
), lines AS (
    SELECT * FROM unique_lines
    WHERE line_id IN (SELECT row_id FROM load_sales WHERE table_name = 'invoice_line' AND outcome = 'loaded')
      AND (recorded_at >= TIMESTAMP '2024-07-01'
           OR invoice_id IN (SELECT invoice_id FROM headers WHERE recorded_at < TIMESTAMP '2024-07-01'))
), early_sums AS (
    SELECT invoice_id, sum(quantity * billed) AS early_sum
    FROM (SELECT * FROM lines WHERE recorded_at < TIMESTAMP '2024-07-01') l JOIN headers USING (invoice_id)
    ASOF JOIN (
        SELECT product_id, effective_date, sum(unit_price) AS billed FROM complete_prices
        WHERE recorded_at < TIMESTAMP '2024-07-01' GROUP BY ALL
    ) p ON l.product_id = p.product_id AND invoice_date >= effective_date
    GROUP BY invoice_id
), full_sums AS (
    SELECT invoice_id, sum(line_amount) AS full_sum FROM priced_lines SEMI JOIN lines USING (line_id) GROUP BY invoice_id
), kept AS (
    SELECT headers.* EXCLUDE (amount), recorded_at < TIMESTAMP '2024-07-01' AS early,
           if(early, coalesce(early_sum, amount), NULL)::DECIMAL(24, 2) AS first_amount,
           coalesce(full_sum, amount)::DECIMAL(24, 2) AS last_amount
    FROM headers LEFT JOIN early_sums USING (invoice_id) LEFT JOIN full_sums USING (invoice_id)
    WHERE if(early, first_amount, last_amount) IS NOT NULL
), winners AS (
    SELECT invoice_id,
           first(d.discount_id ORDER BY pct DESC, d.discount_id) FILTER (first_amount >= min_amount) AS first_winner,
           first(d.discount_id ORDER BY pct DESC, d.discount_id) FILTER (last_amount >= min_amount) AS last_winner,
           list(pct) FILTER (last_amount >= min_amount) AS offers
    FROM kept JOIN discounts d ON invoice_date BETWEEN start_date AND coalesce(end_date, DATE 'infinity')
    WHERE pct IS NOT NULL GROUP BY invoice_id
), applied AS (
    SELECT k.*, offers, b.discount_id AS rule_id,
           if(a.discount_id IS NULL, discounted_amount, first_amount - first_amount * a.pct * 0.01) AS first_reduced,
           if(b.discount_id IS NULL, discounted_amount, last_amount - last_amount * b.pct * 0.01) AS last_reduced
    FROM kept k LEFT JOIN winners USING (invoice_id)
    LEFT JOIN discounts a ON a.discount_id = coalesce(first_winner, k.discount_id)
    LEFT JOIN discounts b ON b.discount_id = coalesce(last_winner, first_winner, k.discount_id)
)
SELECT invoice_id, last_amount::DECIMAL(18, 2) AS amount, rule_id AS discount_id,
       last_reduced::DECIMAL(28, 6) AS discounted_amount, coalesce(last_reduced, last_amount)::DECIMAL(28, 6) AS total_amount,
       if(early, coalesce(first_reduced, first_amount), NULL)::DECIMAL(28, 6) AS previous_total,
       (SELECT count(*) FROM lines l WHERE l.invoice_id = applied.invoice_id) AS n_lines,
       coalesce(len(list_filter(offers, lambda pct: pct = list_max(offers))), 0) AS n_best_rules
FROM applied
