-- Lines and headers paired within 24 hours, and those left alone.
-- uses: unique_invoices, unique_lines
SELECT coalesce(l.invoice_id, i.invoice_id) AS invoice_id, line_id,
       CASE WHEN line_id IS NULL THEN 'header_alone' WHEN i.invoice_id IS NULL THEN 'line_alone'
            ELSE 'matched' END AS status,
       CAST(trunc((epoch_us(l.recorded_at) - epoch_us(i.recorded_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM unique_lines l
FULL JOIN unique_invoices i
    ON l.invoice_id = i.invoice_id AND abs(epoch_us(l.recorded_at) - epoch_us(i.recorded_at)) <= 86400000000
