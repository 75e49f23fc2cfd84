SELECT guid, count(*)::INTEGER AS n_columns,
       'CREATE TABLE IF NOT EXISTS ' || any_value(entity.attributes.name) || ' (' || string_agg(
           column_name || ' ' || if(data_type = 'varchar', 'string', data_type), ', '
           ORDER BY col_pos
       ) || ');' AS statement
FROM current_dumps
JOIN (SELECT *, entry.attributes.data_type AS data_type FROM named_columns) USING (guid)
WHERE entity.attributes.name IS NOT NULL AND data_type IS NOT NULL
GROUP BY guid
