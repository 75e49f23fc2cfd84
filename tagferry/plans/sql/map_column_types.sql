SELECT guid, col_pos, column_name, data_type, length,
       if(data_type = 'varchar', 'string', data_type) AS target_type,
       data_type IS NOT DISTINCT FROM 'varchar' AS changed
FROM source_objects
WHERE level = 'column'
