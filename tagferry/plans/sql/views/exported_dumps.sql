-- The readable dump lines in the shape of entity dumps.
SELECT line_id AS dump_seq, written_at AS fetched_at,
       unnest(from_json(document, replace(
           '{"entities": "ENTITY[]", "referredEntities": "MAP(TEXT, ENTITY)"}',
           'ENTITY',
           'STRUCT(guid TEXT, typeName TEXT, attributes STRUCT(name TEXT, qualifiedName TEXT, '
           || 'userDescription TEXT, data_type TEXT, length BIGINT), labels TEXT[], '
           || 'classifications STRUCT(typeName TEXT, attributes STRUCT(endorsement TEXT))[], '
           || 'relationshipAttributes STRUCT(db STRUCT(displayText TEXT), '
           || 'columns STRUCT(guid TEXT)[]))'
       )))
FROM export_documents
WHERE kind = 'entity' AND document IS NOT NULL
