SELECT guid, catalog_name, schema_name, table_name, type_name, display_name,
       count(DISTINCT col_pos)::INTEGER AS n_columns, arg_min(column_name, col_pos) AS first_column
FROM source_classes
GROUP BY ALL
HAVING bool_and(level = 'column')
