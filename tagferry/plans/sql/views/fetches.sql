-- Every dump that belongs to a guid, once however often it was delivered.
SELECT entities[1].guid AS guid, dump_seq, fetched_at, entities[1] AS entity, referredEntities
FROM entity_dumps
WHERE entities[1].guid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dump_seq) = 1
