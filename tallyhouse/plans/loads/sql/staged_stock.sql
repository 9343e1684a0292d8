-- The fields of the stock lines as written.
SELECT file_name, line_no, f[1] AS code, f[2] AS time, f[3] AS quantity
FROM (SELECT *, string_split(content, chr(9)) AS f FROM stock_file)
WHERE len(f) = 3
