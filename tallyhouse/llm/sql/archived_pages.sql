WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           min(page_id) OVER (PARTITION BY payload) AS first_page
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND first_page < page_id, 'revisit', 'response') AS record_type,
       if(payload_bytes >= 100 AND first_page < page_id, first_page, NULL) AS refers_to
FROM payloads
