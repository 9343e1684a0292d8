-- Invoice headers, each once.
SELECT DISTINCT * FROM invoices
