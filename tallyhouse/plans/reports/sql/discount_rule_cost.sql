-- The reach and cost of every discount rule.
-- uses: settle_invoices
WITH won AS (SELECT * FROM settle_invoices SEMI JOIN eligible_discounts USING (invoice_id, discount_id)),
carried AS (SELECT * FROM settle_invoices ANTI JOIN won USING (invoice_id))
SELECT discount_id,
       (SELECT count(*) FROM settle_invoices
        WHERE invoice_date >= start_date AND (end_date IS NULL OR invoice_date <= end_date)) AS n_in_period,
       (SELECT count(*) FROM eligible_discounts e WHERE e.discount_id = d.discount_id) AS n_eligible,
       (SELECT count(*) FROM won WHERE won.discount_id = d.discount_id) AS n_won,
       (SELECT count(*) FROM carried WHERE carried.discount_id = d.discount_id) AS n_carried,
       (SELECT coalesce(sum(amount - total_amount), 0) FROM won WHERE won.discount_id = d.discount_id) AS cost
FROM discounts d
