-- The last fetched source table at each address.
SELECT *
FROM source_objects
WHERE level = 'table'
QUALIFY row_number() OVER (PARTITION BY address ORDER BY fetched_at DESC, dump_seq DESC) = 1
