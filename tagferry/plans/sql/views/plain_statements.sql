-- The statements of all hits in the plain spelling.
SELECT *,
       concat_ws('.', address.catalog_name, address.schema_name, address.table_name) AS name,
       '''' || list_aggregate(tag_keys, 'string_agg', ''',''') || ''''
           || coalesce(' = ''' || replace(value, '''', '\''') || '''', '') AS tags,
       CASE
           WHEN level = 'column' THEN 'ALTER TABLE ' || name || ' ALTER COLUMN ' || CASE kind
               WHEN 'comment' THEN address.column_name || ' COMMENT ''' || value || ''';'
               WHEN 'endorsement' THEN address.column_name || ' SET TAGS (' || tags || ');'
               ELSE ' ' || address.column_name || ' SET TAGS (' || tags || ');'
           END
           WHEN kind = 'comment' AND level = 'catalog'
               THEN 'COMMENT ON CATALOG ' || name || ' IS ''' || value || ''';'
           WHEN kind = 'comment'
               THEN 'COMMENT ON ' || upper(level) || ' ' || name || ' IS "' || value || '";'
           WHEN level = 'schema' AND kind IN ('labels', 'classifications')
               THEN 'ALTER SCHEMA ' || name || ' SET TAGS (' || tags || ')'
           ELSE 'ALTER ' || upper(level) || ' ' || name || ' SET TAGS (' || tags || ');'
       END AS statement
FROM planned_changes
