WITH heirs AS (
    SELECT catalog_name, schema_name, table_name, column_name, unnest([0, 1, 2, 3]) AS distance,
           unnest([address,
                   ('table', catalog_name, schema_name, table_name, NULL),
                   ('schema', catalog_name, schema_name, NULL, NULL),
                   ('catalog', catalog_name, NULL, NULL, NULL)]) AS holder
    FROM target_addresses
    WHERE level = 'column'
)
SELECT catalog_name, schema_name, table_name, column_name, tag_key,
       arg_min_null(value, distance) AS tag_value, arg_min(address.level, distance) AS from_level,
       count(*)::INTEGER AS n_levels
FROM heirs JOIN merged_items ON address IS NOT DISTINCT FROM holder
WHERE tag_key IS NOT NULL AND (tag_key != 'classifications' OR value IS DISTINCT FROM '')
GROUP BY ALL
