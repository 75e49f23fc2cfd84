SELECT * EXCLUDE (raw_text), raw_text.replace('''', '\''') AS compat_text,
       raw_text.replace('\', '\\').replace('''', '\''').replace('${', '$\{')
               .replace(chr(10), '\n').replace(chr(13), '\r') AS safe_text
FROM (
    SELECT * EXCLUDE (tag_name) FROM normalize_tag_names
    UNION ALL
    SELECT guid, level, col_pos, 'description', 0, raw_description FROM source_objects
)
WHERE raw_text IS NOT NULL
