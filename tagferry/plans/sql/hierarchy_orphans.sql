SELECT *
FROM (
    SELECT guid, level, catalog_name, schema_name, table_name,
           catalog_name NOT IN (SELECT catalog_name FROM source_objects WHERE level = 'catalog')
               AS missing_catalog,
           level = 'table' AND NOT EXISTS (
               SELECT 1
               FROM source_objects p
               WHERE p.level = 'schema'
                 AND p.catalog_name = o.catalog_name AND p.schema_name = o.schema_name
           ) AS missing_schema
    FROM source_objects o
    WHERE level IN ('schema', 'table')
)
WHERE missing_catalog OR missing_schema
