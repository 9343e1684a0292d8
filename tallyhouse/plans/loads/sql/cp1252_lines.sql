-- The lines of the two binary feeds as text. The string holds code page 1252's bytes 0x80 to 0x9F in order.
SELECT feed, file_name, line_no, coalesce(array_to_string([
    CASE WHEN code BETWEEN 128 AND 159 THEN substr('€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ', code - 127, 1) ELSE chr(code) END
    FOR code IN [CAST('0x' || pair AS INTEGER) FOR pair IN regexp_extract_all(hex(content), '..')]
], ''), '') AS raw_line
FROM (
    SELECT 'employee_file' AS feed, * FROM employee_file
    UNION ALL
    SELECT 'region_file', * FROM region_file
)
