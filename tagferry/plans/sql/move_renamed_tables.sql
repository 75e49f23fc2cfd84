-- read both_crawls as entity_dumps
-- read moved_hits as search_hits
WITH spelt AS (
    SELECT i.*, k.literal AS key_literal, v.literal AS value_literal,
           if(tag_key IS NULL, 'comment', 'tags') AS kind,
           ['`' || replace(part, '`', '``') || '`'
            FOR part IN [catalog_name, schema_name, table_name, column_name]] AS quoted,
           'TABLE ' || array_to_string(quoted[1:3], '.')
               || coalesce(' ALTER COLUMN ' || quoted[4], '') AS object
    FROM moved_items i
    LEFT JOIN safe_literals k ON k.text = i.tag_key
    LEFT JOIN safe_literals v ON v.text = i.value
)
SELECT guid, catalog_name, schema_name, table_name, column_name, kind, 'ready' AS status,
       count(*) AS n_items,
       CASE
           WHEN kind = 'tags' THEN 'ALTER ' || object || ' SET TAGS ('
               || string_agg(concat_ws(' = ', key_literal, value_literal), ',' ORDER BY tag_key)
               || ');'
           WHEN column_name IS NULL
               THEN 'COMMENT ON ' || object || ' IS ' || any_value(value_literal) || ';'
           ELSE 'ALTER ' || object || ' COMMENT ' || any_value(value_literal) || ';'
       END AS statement
FROM spelt
GROUP BY guid, catalog_name, schema_name, table_name, column_name, kind, object
UNION ALL
SELECT m.guid, catalog_name, schema_name, table_name, NULL, 'create', c.status, n_columns,
       c.statement
FROM follow_table_renames m
JOIN create_missing_tables c USING (catalog_name, schema_name, table_name)
WHERE m.status = 'other_schema'
