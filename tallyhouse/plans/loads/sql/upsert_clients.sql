-- Each client's latest valid record.
-- uses: valid_clients
SELECT client_id, client_name, birth_date, client_type, postal_code,
       min(exported_at) OVER (PARTITION BY client_id) AS first_seen, exported_at AS last_seen
FROM valid_clients
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY exported_at DESC, file_name DESC, record_no DESC) = 1
