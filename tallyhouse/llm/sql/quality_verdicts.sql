WITH parts AS (
    SELECT row_number() OVER () AS row_no, doc_id, body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT row_no, place, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS 4 PRECEDING) AS five FROM placed
), repeated AS (
    SELECT row_no, count(DISTINCT place - back) AS n_repeat_words
    FROM (SELECT * FROM windows WHERE place >= 5 QUALIFY count(*) OVER (PARTITION BY row_no, five) > 1), range(5) r(back)
    GROUP BY row_no
), kinds AS (
    SELECT row_no, sum(length(word)) AS word_chars, count_if(regexp_matches(word, '\pL')) AS n_letter_words,
           count_if(list_contains(string_split(
               'the of and to a in is that it for was on with as be by are this at from have '
               || 'der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als '
               || 'de la le et les des en un du une que est pour qui dans par pas au sur avec '
               || 'de la que el en y los del se las por un para con no una su al es lo', ' '), lower(word))) AS n_stop_words
    FROM placed GROUP BY row_no
), counted AS (
    SELECT doc_id, len(words) AS n_words, coalesce(word_chars, 0)::BIGINT AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, n_letter_words, n_stop_words, len(lines) AS n_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '^ *[-*•]'))) AS n_bullet_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.{3}|…)\r? *$'))) AS n_ellipsis_lines
    FROM parts LEFT JOIN repeated USING (row_no) LEFT JOIN kinds USING (row_no)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 10, 'too_short', NULL),
        if(5 * n_repeat_words > n_words, 'repeated_words', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(n_words >= 25 AND 5 * n_letter_words < 3 * n_words, 'few_letters', NULL),
        if(n_words >= 50 AND 50 * n_stop_words < n_words, 'few_stop_words', NULL),
        if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
        if(n_words >= 50 AND 10 * n_bullet_lines > 9 * n_lines, 'bullet_lines', NULL),
        if(n_words >= 50 AND 10 * n_ellipsis_lines > 3 * n_lines, 'ellipsis_lines', NULL)) AS reasons
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, reasons = '' AS kept, reasons
FROM judged
