-- The records of the XML feeds, found by patterns. This is no XML parser: it takes a document as
-- well-formed if it ends by closing its root, which is enough to tell cut-off exports from whole ones.
SELECT file_name, exported_at, client_type, record_no, v[1] AS customer_id, v[2] AS full_name,
       v[3] AS birth_date, v[4] AS city, v[5] AS state, v[6] AS zipcode
FROM (
    SELECT *, [
        if(element = '', NULL, trim(coalesce(array_to_string([
            CASE WHEN piece LIKE '<![CDATA[%' THEN piece[10:-4]
                 WHEN piece LIKE '<%' THEN ''
                 WHEN piece LIKE '&#%' THEN chr(TRY_CAST('0' || piece[3:-2] AS INTEGER))
                 WHEN piece LIKE '&%'
                     THEN MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': ''''}[piece]
                 ELSE piece END
            FOR piece IN regexp_extract_all(element, '(?s)<!\[CDATA\[.*?\]\]>|<[^>]*>|&[^;]*;|[^<&]+')
        ], ''), ''), ' ' || chr(9) || chr(10) || chr(13)))
        FOR element IN [
            regexp_extract(record, '(?s)<CUSTOMER_ID\s*/>|<CUSTOMER_ID>.*</CUSTOMER_ID>'),
            regexp_extract(record, '(?s)<FULL_NAME\s*/>|<FULL_NAME>.*</FULL_NAME>'),
            regexp_extract(record, '(?s)<BIRTH_DATE\s*/>|<BIRTH_DATE>.*</BIRTH_DATE>'),
            regexp_extract(record, '(?s)<CITY\s*/>|<CITY>.*</CITY>'),
            regexp_extract(record, '(?s)<STATE\s*/>|<STATE>.*</STATE>'),
            regexp_extract(record, '(?s)<ZIPCODE\s*/>|<ZIPCODE>.*</ZIPCODE>')
        ]
    ] AS v
    FROM (
        SELECT file_name, exported_at, client_type, unnest(records) AS record,
               generate_subscripts(records, 1) AS record_no
        FROM (
            SELECT file_name, exported_at,
                   CASE WHEN regexp_matches(content, '</clientesMinoristas>\s*$') THEN 'retail'
                        WHEN regexp_matches(content, '</clientesMayoristas>\s*$') THEN 'wholesale' END AS client_type,
                   regexp_extract_all(regexp_replace(content, '(?s)<!--.*?-->', '', 'g'),
                                      '(?s)<cliente\s*/>|<cliente>.*?</cliente>') AS records
            FROM customer_xml
        )
        WHERE client_type IS NOT NULL
    )
)
