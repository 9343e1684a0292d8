-- Invoice lines, each once.
SELECT DISTINCT * FROM invoice_lines
