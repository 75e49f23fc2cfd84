SELECT catalog_name, schema_name,
       sum(if(level = 'column', list_count(labels), 0))::BIGINT AS n_column_labels,
       sum(len([c FOR c IN classifications
                IF level = 'column' AND c.typeName = 'MICROSOFT.POWERBI.ENDORSEMENT'
                   AND c.attributes.endorsement IS DISTINCT FROM 'Certified']))::BIGINT
           AS n_forced_certified,
       (sum(n_references) FILTER (level = 'table') - count(column_name))::BIGINT
           AS n_skipped_references,
       count(*) FILTER (raw_description != '' AND description = '') AS n_emptied_descriptions,
       count(*) FILTER (data_type = 'varchar' AND length > 0) AS n_dropped_lengths
FROM source_objects
WHERE level IN ('table', 'column')
GROUP BY catalog_name, schema_name
