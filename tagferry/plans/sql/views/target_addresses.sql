-- The target's objects, with the address as one value.
SELECT *,
       {'level': level, 'catalog_name': catalog_name, 'schema_name': schema_name,
        'table_name': table_name, 'column_name': column_name} AS address
FROM target_objects
