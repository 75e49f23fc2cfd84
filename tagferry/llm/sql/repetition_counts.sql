WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        list_filter(
            string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
), triples AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
            unnest(words[2:]) AS second, unnest(words[3:]) AS third
        FROM texts
    )
    WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered
    FROM triples, unnest([0, 1, 2]) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(coalesce(array_to_string(words, ''), '')) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
