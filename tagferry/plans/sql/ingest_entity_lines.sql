WITH usable AS (
    SELECT dump_seq, entities[1].guid AS guid, entities[1].typeName AS type_name,
           entities[1].attributes.name AS name,
           entities[1].attributes.userDescription AS description,
           coalesce(len(entities[1].labels), 0)::INTEGER AS n_labels,
           coalesce(len(entities[1].classifications), 0)::INTEGER AS n_classifications,
           coalesce(len(entities[1].relationshipAttributes.columns), 0)::INTEGER AS n_references,
           coalesce(cardinality(referredEntities), 0)::INTEGER AS n_referred
    FROM exported_dumps
    WHERE entities[1].guid IS NOT NULL
)
SELECT line_id, if(document IS NULL, 'corrupt', if(guid IS NULL, 'no_entity', 'ok')) AS status,
       usable.* EXCLUDE (dump_seq)
FROM export_documents LEFT JOIN usable ON dump_seq = line_id
WHERE kind = 'entity'
