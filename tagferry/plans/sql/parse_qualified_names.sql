SELECT hit_seq, coalesce(len(parts), 0)::INTEGER AS n_segments,
       if(n_segments >= 3, 'ok', 'bad_qualified_name') AS status,
       if(n_segments >= 3, parts[-3], NULL) AS catalog_name,
       if(n_segments >= 3, parts[-2], NULL) AS schema_name,
       catalog_name || '.' || schema_name AS catalog_schema
FROM (SELECT *, string_split(qualifiedName, '/') AS parts FROM search_hits)
WHERE entityType = 'azure_synapse_dedicated_sql_table'
