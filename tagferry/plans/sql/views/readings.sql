-- Every way to read a current entity that gives a complete address, and the columns of tables.
WITH containers AS (
    SELECT *, 'azure_synapse_dedicated_sql_db' AS read_as, 'catalog' AS level,
           entity.attributes.name AS catalog_name, NULL AS schema_name, NULL AS table_name
    FROM current_dumps
    UNION ALL
    SELECT *, 'azure_synapse_dedicated_sql_schema', 'schema',
           entity.relationshipAttributes.db.displayText, entity.attributes.name, NULL
    FROM current_dumps
    UNION ALL
    SELECT *, entity.typeName, 'table',
           string_split(entity.attributes.qualifiedName, '/')[-3],
           string_split(entity.attributes.qualifiedName, '/')[-2],
           entity.attributes.name
    FROM current_dumps
    WHERE entity.typeName = 'azure_synapse_dedicated_sql_table'
), complete AS (
    SELECT * EXCLUDE (referredEntities), entity.typeName AS own_type
    FROM containers
    WHERE catalog_name IS NOT NULL AND entity.attributes.name IS NOT NULL
), parts AS (
    SELECT *, 0 AS col_pos, NULL AS column_name FROM complete
    UNION ALL
    SELECT t.* REPLACE (c.entry AS entity, 'column' AS level), c.col_pos, c.column_name
    FROM complete t JOIN named_columns c USING (guid)
    WHERE t.level = 'table'
)
SELECT * EXCLUDE (entity),
       {'level': level, 'catalog_name': catalog_name, 'schema_name': schema_name,
        'table_name': table_name, 'column_name': column_name} AS address,
       entity.guid AS own_guid,
       entity.attributes.userDescription AS raw_description,
       regexp_replace(coalesce(raw_description, ''), '<[^>]+>', '', 'g') AS description,
       if(level = 'column', entity.attributes.data_type, NULL) AS data_type,
       if(level = 'column', entity.attributes.length, NULL) AS length,
       coalesce(entity.labels, []) AS labels,
       coalesce(entity.classifications, []) AS classifications,
       coalesce(len(entity.relationshipAttributes.columns), 0) AS n_references
FROM parts
