-- Each settled invoice at its buyer's address of the day.
-- uses: settle_invoices, client_history
WITH chosen AS (
    SELECT *, (SELECT max(version) FROM client_history h
               WHERE h.client_id = i.client_id AND CAST(valid_from AS DATE) <= invoice_date) AS in_force
    FROM settle_invoices i
)
SELECT invoice_id, i.client_id, invoice_date, total_amount,
       CASE WHEN h.version IS NULL THEN 'unknown' WHEN in_force IS NULL THEN 'before_first' ELSE 'in_force' END AS placement,
       h.version, h.postal_code, region, state, city, h.postal_code != now.postal_code AS moved_since
FROM chosen i
LEFT JOIN client_history h ON h.client_id = i.client_id AND h.version = if(invoice_date IS NULL, 0, coalesce(in_force, 1))
LEFT JOIN (SELECT * FROM client_history WHERE valid_to IS NULL) now ON now.client_id = h.client_id
LEFT JOIN load_geography g ON g.postal_code = h.postal_code
