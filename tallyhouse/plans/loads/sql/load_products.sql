-- The products whose valid lines all agree, with their size in litres.
-- uses: screened_products
SELECT product_id, product_name, capacity,
       CAST(TRY_CAST(size.number AS DECIMAL(9, 3)) * if(ends_with(size.unit, '3'), 0.001, 1.000) AS DECIMAL(12, 6))
            AS litres
FROM (
    SELECT DISTINCT product_id, product_name, capacity, regexp_extract(
        capacity, '^([0-9]{1,6}(?:\.[0-9]{1,3})?) *([Ll][Ii][Tt][Ee][Rr]|[Cc][Mm]3)(?: |$)', ['number', 'unit']
    ) AS size
    FROM screened_products WHERE error_code IS NULL
)
QUALIFY count(*) OVER (PARTITION BY product_id) = 1
