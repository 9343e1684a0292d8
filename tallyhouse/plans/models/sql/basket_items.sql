-- The distinct products bought under each invoice id.
SELECT DISTINCT invoice_id, product_id FROM invoice_lines
WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
