SELECT address.*, value AS comment, last_hit_seq, n_writes FROM merged_items WHERE tag_key IS NULL
