-- Three appends: the files before 2024, the other files, and nothing.
-- uses: screened_stock
SELECT run, n_files, rows_added, quantity_added,
       if(rows_added > 0, rows_after - rows_added + 1, NULL) AS first_id,
       if(rows_added > 0, rows_after, NULL) AS last_id, rows_after
FROM (
    SELECT run, count(DISTINCT file_name) AS n_files, count(quantity) AS rows_added,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity_added,
           CAST(sum(count(quantity)) OVER (ORDER BY run) AS BIGINT) AS rows_after
    FROM (VALUES (1), (2), (3)) runs(run)
    LEFT JOIN (SELECT DISTINCT file_name, if(file_name < 'stock_2024', 1, 2) AS run FROM stock_file) USING (run)
    LEFT JOIN (SELECT file_name, quantity FROM screened_stock WHERE error_code IS NULL) USING (file_name)
    GROUP BY run
)
