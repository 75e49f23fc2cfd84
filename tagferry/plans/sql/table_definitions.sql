SELECT guid, entity.attributes.name AS table_name, count(col_pos)::INTEGER AS n_columns,
       coalesce(string_agg(
           column_name || concat(':', entry.attributes.data_type, ':', entry.attributes.length),
           '|' ORDER BY col_pos
       ), '') AS column_list,
       count(*) FILTER (regexp_replace(entry.attributes.userDescription, '<[^>]+>', '', 'g') != '')
           ::INTEGER AS n_described,
       coalesce(sum(len(entry.classifications)), 0)::INTEGER AS n_classifications
FROM current_dumps LEFT JOIN named_columns USING (guid)
WHERE entity.typeName = 'azure_synapse_dedicated_sql_table' AND entity.attributes.name IS NOT NULL
GROUP BY ALL
