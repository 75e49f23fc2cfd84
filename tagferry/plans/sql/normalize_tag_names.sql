SELECT *,
       raw_text.regexp_replace('[^\p{L}\p{N}_\p{Z}\x09-\x0D\x1C-\x1F\x{85}]', '', 'g')
               .regexp_replace('[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]+', '_', 'g') AS tag_name
FROM (
    SELECT guid, level, col_pos, 'label' AS origin, item_pos, label AS raw_text FROM source_labels
    UNION ALL
    SELECT guid, level, col_pos, 'classification', item_pos, display_name FROM source_classes
)
WHERE raw_text IS NOT NULL
