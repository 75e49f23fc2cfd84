WITH used AS (
    SELECT *
    FROM map_column_types
    WHERE data_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY guid, column_name ORDER BY col_pos) = 1
)
SELECT catalog_name, schema_name, table_name, guid, count(c.col_pos)::INTEGER AS n_columns,
       CASE
           WHEN n_columns = 0 THEN 'no_columns'
           WHEN bool_or(
               NOT regexp_full_match(c.data_type, '[A-Za-z][A-Za-z0-9_]*(\([0-9]+(,[0-9]+)?\))?')
               OR contains(concat_ws('.', catalog_name, schema_name, table_name, c.column_name),
                           '${')
           ) THEN 'unsafe_text'
           ELSE 'ready'
       END AS status,
       if(status = 'ready', format(
           'CREATE TABLE IF NOT EXISTS `{}`.`{}`.`{}` ({});',
           replace(catalog_name, '`', '``'), replace(schema_name, '`', '``'),
           replace(table_name, '`', '``'),
           string_agg('`' || replace(c.column_name, '`', '``') || '` ' || target_type, ', '
                      ORDER BY c.col_pos)
       ), NULL) AS statement
FROM newest_source_tables s
ANTI JOIN target_addresses t ON t.address IS NOT DISTINCT FROM s.address
LEFT JOIN used c USING (guid)
GROUP BY catalog_name, schema_name, table_name, guid
