-- Ids and postal codes outside their unsigned types.
-- uses: client_records
SELECT file_name, element, value, if(regexp_full_match(value, '[+-]?[0-9]+'), 'out_of_range', 'not_integer') AS problem
FROM (
    SELECT file_name, unnest(['CUSTOMER_ID', 'ZIPCODE']) AS element, unnest([customer_id, zipcode]) AS value,
           unnest([65535, 4294967295]) AS highest
    FROM client_records
)
WHERE NOT (regexp_full_match(value, '[+-]?[0-9]+') AND coalesce(TRY_CAST(value AS DOUBLE), -1) BETWEEN 0 AND highest)
  AND value IS NOT NULL
