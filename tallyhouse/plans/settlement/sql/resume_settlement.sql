-- The rows that each of the six steps matches and leaves, with a restart after the second.
-- uses: purge_invoice_lines, discounted_amounts
SELECT unnest([1, 2, 3, 4, 5, 6]) AS step,
       unnest(['update_amount', 'delete_lines', 'delete_invoices',
               'update_discount', 'update_discounted', 'update_total']) AS step_name,
       unnest([1, 1, 2, 2, 2, 2]) AS attempt,
       unnest([priced, lines_in - lines_out, invoices_in - kept, eligible, discounted, kept]) AS rows_affected,
       unnest([invoices_in, invoices_in, kept, kept, kept, kept]) AS invoices_after,
       unnest([lines_in, lines_out, lines_out, lines_out, lines_out, lines_out]) AS lines_after
FROM (
    SELECT (SELECT count(*) FROM unique_invoices) AS invoices_in,
           (SELECT count(*) FROM unique_lines) AS lines_in,
           (SELECT count(*) FROM invoice_amounts) AS priced,
           (SELECT count(*) FROM settle_invoices) AS kept,
           (SELECT count(*) FROM purge_invoice_lines) AS lines_out,
           (SELECT count(DISTINCT invoice_id) FROM eligible_discounts) AS eligible,
           (SELECT count(*) FROM discounted_amounts) AS discounted
)
