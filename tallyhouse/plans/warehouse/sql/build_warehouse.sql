-- The control totals of the ten tables.
-- uses: stored_sales, load_calendar, stock_records
WITH stored(table_name, id, money) AS (
    SELECT table_name, row_id, total_amount FROM stored_sales
    UNION ALL SELECT 'calendar', date_id, NULL FROM load_calendar
    UNION ALL SELECT 'geography', postal_code, NULL FROM load_geography
    UNION ALL SELECT 'client', client_id, NULL FROM load_clients
    UNION ALL SELECT 'product', product_id, NULL FROM load_products
    UNION ALL SELECT 'employee', employee_id, NULL FROM load_employees
    UNION ALL SELECT 'stock', row_number() OVER (), NULL FROM stock_records
)
SELECT table_name, count(id) AS n_rows, CAST(coalesce(sum(id), 0) AS DECIMAL(38, 0)) AS key_sum,
       CAST(if(table_name = 'invoice', coalesce(sum(money), 0), NULL) AS DECIMAL(38, 6)) AS total_amount
FROM unnest(['calendar', 'geography', 'client', 'product', 'stock', 'employee',
             'price', 'discount', 'invoice', 'invoice_line']) all_tables(table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
