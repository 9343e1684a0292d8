-- The lines of the four delimited feeds that are wrong in themselves.
-- uses: screened_feeds
SELECT * EXCLUDE (key_loaded) FROM screened_feeds WHERE error_code IS NOT NULL
