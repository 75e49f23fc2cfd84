WITH written AS (
    SELECT *, count(*) OVER (PARTITION BY address) AS n_tags,
           tag_key.regexp_replace('^[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]+', '')
                  .regexp_replace('[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]+$', '') AS trimmed
    FROM merged_items
    WHERE tag_key IS NOT NULL
    QUALIFY n_writes > 0
), broken AS (
    SELECT *, 'blank_key' AS rule FROM written WHERE trimmed = ''
    UNION ALL
    SELECT *, 'padded_key' FROM written WHERE trimmed NOT IN ('', tag_key)
    UNION ALL
    SELECT *, 'forbidden_character' FROM written WHERE regexp_matches(tag_key, '[-.,=/:]')
    UNION ALL
    SELECT *, 'long_key' FROM written WHERE length(tag_key) > 255
    UNION ALL
    SELECT *, 'long_value' FROM written WHERE length(value) > 255
    UNION ALL
    SELECT *, 'too_many_tags' FROM written WHERE n_tags > 50 AND NOT existed
)
SELECT address.*, tag_key, rule,
       if(rule IN ('padded_key', 'forbidden_character'), nullif(
           trimmed.regexp_replace('[^\p{L}\p{N}_\p{Z}\x09-\x0D\x1C-\x1F\x{85}]', '', 'g')
                  .regexp_replace('[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]+', '_', 'g'), ''
       ), NULL) AS suggested_key,
       last_hit_seq
FROM broken
