WITH needed AS (
    SELECT 'catalog' AS level, catalog_name, NULL AS schema_name,
           count(*) FILTER (o.level = 'table') AS n_tables
    FROM source_objects o
    GROUP BY catalog_name
    UNION ALL
    SELECT 'schema', catalog_name, schema_name, count(*) FILTER (level = 'table')
    FROM source_objects
    WHERE level != 'catalog'
    GROUP BY catalog_name, schema_name
)
SELECT *,
       if(contains(concat_ws('.', catalog_name, schema_name), '${'), 'unsafe_text', 'ready')
           AS status,
       if(status = 'ready', concat(
           'CREATE ', upper(level), ' IF NOT EXISTS `', replace(catalog_name, '`', '``'),
           '`.`' || replace(schema_name, '`', '``'), '`;'
       ), NULL) AS statement
FROM needed n
ANTI JOIN target_addresses t
    ON t.address IS NOT DISTINCT FROM (n.level, n.catalog_name, n.schema_name, NULL, NULL)
