-- Lines numbered by batch, invoice and id.
-- uses: unique_lines
SELECT line_id, invoice_id, if(recorded_at < TIMESTAMP '2024-07-01', 1, 2) AS batch,
       row_number() OVER (ORDER BY batch, invoice_id NULLS LAST, line_id) AS line_key
FROM unique_lines
