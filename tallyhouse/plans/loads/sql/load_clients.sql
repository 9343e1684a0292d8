-- The clients whose valid records all agree.
-- uses: valid_clients
SELECT * FROM (SELECT DISTINCT client_id, client_name, birth_date, client_type, postal_code FROM valid_clients)
QUALIFY count(*) OVER (PARTITION BY client_id) = 1
