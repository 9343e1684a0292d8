-- The staging table of both XML feeds.
-- uses: client_records
SELECT * EXCLUDE (exported_at, record_no) FROM client_records
