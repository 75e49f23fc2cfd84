SELECT level, catalog_name, schema_name, table_name, column_name, kind, tag_key,
       CASE
           WHEN kind = 'comment' THEN comment_object || coalesce(v.literal, '''''') || ';'
           WHEN action = 'remove' THEN alter_object || ' UNSET TAGS (' || k.literal || ');'
           ELSE alter_object || ' SET TAGS (' || concat_ws(' = ', k.literal, v.literal) || ');'
       END AS statement
FROM rollback_plan r
JOIN safe_openings o
    ON o.address IS NOT DISTINCT FROM (level, catalog_name, schema_name, table_name, column_name)
SEMI JOIN target_addresses t ON t.address IS NOT DISTINCT FROM o.address
LEFT JOIN safe_literals k ON k.text = r.tag_key
LEFT JOIN safe_literals v ON v.text = r.restore_value
