WITH earlier AS (
    SELECT name, if(has_options, option_name, description) AS old_display
    FROM load_type_definitions
    WHERE export_id < (SELECT max(export_id) FROM type_definitions)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY export_id DESC, def_pos DESC) = 1
)
SELECT DISTINCT guid, level, col_pos, catalog_name, schema_name, table_name, column_name, type_name,
       old_display, display_name AS new_display
FROM source_classes LEFT JOIN earlier ON name = type_name
WHERE old_display IS DISTINCT FROM display_name
