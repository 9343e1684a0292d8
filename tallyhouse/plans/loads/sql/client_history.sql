-- Every version of each client, with its period.
-- uses: valid_clients
WITH counted AS (
    SELECT *, (client_name, birth_date, client_type, postal_code) AS details FROM valid_clients
    QUALIFY row_number() OVER (PARTITION BY client_id, exported_at ORDER BY file_name DESC, record_no DESC) = 1
), opening AS (
    SELECT * FROM counted QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY client_id ORDER BY exported_at)
)
SELECT client_id, CAST(row_number() OVER in_time AS INTEGER) AS version, client_name, birth_date, client_type, postal_code,
       exported_at AS valid_from, lead(exported_at) OVER in_time AS valid_to
FROM opening WINDOW in_time AS (PARTITION BY client_id ORDER BY exported_at)
