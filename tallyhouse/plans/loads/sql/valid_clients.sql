-- The valid records of the XML feeds, converted.
-- uses: client_records, load_geography
SELECT * FROM (
    SELECT TRY_CAST(customer_id AS BIGINT) AS client_id, full_name AS client_name,
           CAST(try_strptime(r.birth_date, ['%d/%m/%Y', '%Y-%m-%d']) AS DATE) AS birth_date,
           client_type, postal_code, file_name, exported_at, record_no
    FROM client_records r JOIN load_geography ON postal_code = TRY_CAST(zipcode AS BIGINT)
    WHERE regexp_full_match(customer_id, '[0-9]{1,18}') AND regexp_full_match(zipcode, '[0-9]{1,18}')
      AND regexp_full_match(r.birth_date, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d') AND length(full_name) <= 50
)
WHERE year(birth_date) >= 1
