SELECT catalog_name,
       row_number() OVER (PARTITION BY catalog_name ORDER BY n_classified DESC, n_types DESC, guid)
           ::INTEGER AS table_rank,
       guid, schema_name, table_name, n_classified, n_types, n_columns
FROM (
    SELECT guid, catalog_name, schema_name, table_name,
           count(DISTINCT col_pos)::INTEGER AS n_classified,
           count(DISTINCT type_name)::INTEGER AS n_types
    FROM source_classes
    WHERE level = 'column'
    GROUP BY ALL
)
JOIN (SELECT guid, count(*)::INTEGER AS n_columns FROM named_columns GROUP BY guid) USING (guid)
QUALIFY table_rank <= 10
