SELECT address.*, old_value AS old_comment, value AS new_comment,
       CASE
           WHEN coalesce(old_value, '') = value THEN 'unchanged'
           WHEN coalesce(old_value, '') = '' THEN 'add'
           WHEN value = '' THEN 'erase'
           ELSE 'replace'
       END AS action
FROM merged_items
WHERE tag_key IS NULL AND n_writes > 0
