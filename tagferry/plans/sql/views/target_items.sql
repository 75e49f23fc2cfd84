-- The target's tags and, with a null key, its comments.
SELECT {'level': level, 'catalog_name': catalog_name, 'schema_name': schema_name,
        'table_name': table_name, 'column_name': column_name} AS address,
       tag_key, coalesce(tag_value, comment) AS value
FROM (SELECT * FROM target_tags UNION ALL BY NAME SELECT * FROM target_comments)
