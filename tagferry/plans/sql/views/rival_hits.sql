-- One hit of its own type for each of the rival dumps.
SELECT dump_seq AS hit_seq, entities[1].guid AS id, entities[1].typeName AS entityType
FROM rival_dumps
