SELECT address.*, tag_key, last_hit_seq AS hit_seq, old_value, value AS new_value,
       CASE
           WHEN NOT existed THEN 'insert'
           WHEN old_value IS DISTINCT FROM value THEN 'update'
           ELSE 'unchanged'
       END AS action
FROM merged_items
WHERE tag_key IS NOT NULL AND n_writes > 0
