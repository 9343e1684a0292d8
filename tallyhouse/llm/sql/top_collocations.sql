-- Each language's 2,000 strongest phrases of two or three words that are no fragment of a longer one.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )), '[^\x20\x09]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang, unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1:i + size])) AS gram
    FROM pieces, range(1, 4) sizes(size)
), counts AS (
    SELECT lang, gram, count(*) AS f FROM occurrences GROUP BY ALL
), candidates AS (
    SELECT * FROM counts WHERE len(gram) > 1 AND f >= 10
), scored AS (
    SELECT c.lang, c.gram, c.f AS a, head.f AS l, tail.f AS r,
           CAST(1000000::HUGEINT * c.f * c.f // (head.f::HUGEINT * tail.f) AS BIGINT) AS score
    FROM (SELECT *, unnest(range(1, len(gram))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.gram = c.gram[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.gram = c.gram[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.gram ORDER BY score, k) = 1
), extended AS (
    SELECT *, array_to_string(gram, ' ') AS phrase,
           coalesce(on_left, 0) AS left_extension, coalesce(on_right, 0) AS right_extension
    FROM scored
    LEFT JOIN (SELECT lang, gram[2:] AS gram, max(f) AS on_left FROM candidates GROUP BY ALL) USING (lang, gram)
    LEFT JOIN (SELECT lang, gram[:-2] AS gram, max(f) AS on_right FROM candidates GROUP BY ALL) USING (lang, gram)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score, left_extension, right_extension
FROM extended JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE 100 * greatest(left_extension, right_extension) < 50 * a
QUALIFY rank <= 2000
