-- Each header once, accepted or diverted.
-- uses: unique_invoices, load_employees, load_clients
SELECT invoice_id, coalesce(error[1], 'accepted') AS outcome, error[2] AS error_column, client_type
FROM (
    SELECT invoice_id, client_type,
           CASE WHEN i.employee_id IS NULL THEN ['missing', 'employee_id']
                WHEN i.client_id IS NULL THEN ['missing', 'client_id']
                WHEN invoice_date IS NULL THEN ['missing', 'invoice_date']
                WHEN e.employee_id IS NULL THEN ['orphan', 'employee_id']
                WHEN c.client_id IS NULL THEN ['orphan', 'client_id'] END AS error
    FROM unique_invoices i
    LEFT JOIN load_employees e ON e.employee_id = i.employee_id
    LEFT JOIN load_clients c ON c.client_id = i.client_id
)
