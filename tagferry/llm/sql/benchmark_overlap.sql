WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), item_windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS width,
        array_to_string(words[place:place + 9], ' ') AS phrase
    FROM texts, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS places(place)
    WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT id, place, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM texts, (SELECT DISTINCT width FROM item_windows),
        unnest(generate_series(1, len(words) - width + 1)) AS places(place)
    WHERE NOT is_item
), hits AS (
    SELECT id, item_id, unnest(range(place, place + width)) AS place
    FROM document_windows JOIN item_windows USING (phrase)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id, n_words
