SELECT guid, dump_seq, fetched_at,
       (SELECT min(fetched_at) FROM fetches f WHERE f.guid = d.guid) AS first_fetched_at,
       entity.typeName AS type_name, entity.attributes.name AS name,
       entity.attributes.qualifiedName AS qualified_name,
       coalesce(len(entity.relationshipAttributes.columns), 0)::INTEGER AS n_references
FROM current_dumps d
