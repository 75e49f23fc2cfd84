SELECT address.*, tag_key, value AS tag_value, last_hit_seq, n_writes
FROM merged_items
WHERE tag_key IS NOT NULL
