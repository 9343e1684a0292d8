-- Two requests to empty a built warehouse. It has no orphans, so every line blocks the first one.
-- uses: build_warehouse
SELECT request, table_name, if(request = 1 AND has_lines, 'refused', 'done') AS status,
       if(request = 2 AND listed AND NOT has_lines, 0, n_rows) AS rows_before,
       if(status = 'done' AND listed, 0, n_rows) AS rows_after,
       if(request = 1 AND table_name = 'invoice_line', n_rows, 0) AS blocking_rows
FROM (
    SELECT unnest([1, 2]) AS request, table_name, n_rows, table_name NOT IN ('product', 'stock', 'price') AS listed,
           (SELECT n_rows > 0 FROM build_warehouse WHERE table_name = 'invoice_line') AS has_lines
    FROM build_warehouse
)
