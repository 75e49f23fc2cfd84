SELECT address.*, if(tag_key IS NULL, 'comment', 'tag') AS kind, tag_key, value, last_hit_seq
FROM merged_items
