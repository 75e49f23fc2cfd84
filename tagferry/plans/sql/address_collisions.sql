SELECT level,
       translate(COLUMNS(['catalog_name', 'schema_name', 'table_name']),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
       count(*) AS n_guids, count(DISTINCT address) AS n_spellings,
       count(DISTINCT description) AS n_descriptions,
       last(guid ORDER BY fetched_at, dump_seq) AS latest_guid
FROM source_objects
WHERE level != 'column'
GROUP BY ALL
HAVING n_guids > 1
