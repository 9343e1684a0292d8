-- The fields of the catalogue lines as written.
SELECT file_name, line_no, f[1] AS code, f[2] AS name, f[3] AS package
FROM (SELECT *, string_split(content, '|') AS f FROM product_file)
WHERE len(f) = 3
