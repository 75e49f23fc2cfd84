WITH shared AS (
    SELECT guid, catalog_name, schema_name, table_name
    FROM newest_source_tables s
    SEMI JOIN target_addresses t ON t.address IS NOT DISTINCT FROM s.address
), in_source AS (
    SELECT guid, column_name, arg_min_null(target_type, col_pos) AS source_type
    FROM map_column_types
    GROUP BY ALL
), in_target AS (
    SELECT guid, column_name, data_type AS target_type
    FROM target_objects JOIN shared USING (catalog_name, schema_name, table_name)
    WHERE level = 'column' AND column_name IS NOT NULL
)
SELECT catalog_name, schema_name, table_name, column_name, source_type, target_type,
       CASE
           WHEN t.guid IS NULL THEN 'only_source'
           WHEN s.guid IS NULL THEN 'only_target'
           ELSE 'type_differs'
       END AS status
FROM in_source s
FULL JOIN in_target t USING (guid, column_name)
JOIN shared ON shared.guid = coalesce(s.guid, t.guid)
WHERE s.guid IS NULL OR t.guid IS NULL OR source_type IS DISTINCT FROM target_type
