-- The postal codes whose valid lines all agree.
-- uses: screened_geography
SELECT *, 1 AS region_id
FROM (SELECT DISTINCT region, state, city, postal_code FROM screened_geography WHERE error_code IS NULL)
QUALIFY count(*) OVER (PARTITION BY postal_code) = 1
