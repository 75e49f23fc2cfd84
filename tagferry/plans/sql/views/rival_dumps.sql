-- Each incoming dump that wins and the stored dump that it replaces, as entities of their own.
WITH arrived AS (
    SELECT entities[1].guid AS guid, *
    FROM exported_dumps
    WHERE guid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY guid ORDER BY fetched_at DESC, dump_seq DESC) = 1
), held AS (
    SELECT entities[1].guid AS guid, *
    FROM main.entity_dumps
    QUALIFY row_number() OVER (PARTITION BY guid ORDER BY fetched_at DESC, dump_seq DESC) = 1
), sides AS (
    SELECT a.guid AS own_guid, a.dump_seq AS line_id, a.fetched_at, is_incoming,
           if(h.guid IS NULL, 'inserted', 'updated') AS action,
           if(is_incoming, a.entities[1], h.entities[1]) AS entity,
           if(is_incoming, a.referredEntities, h.referredEntities) AS referredEntities
    FROM arrived a LEFT JOIN held h USING (guid), (VALUES (true), (false)) AS side(is_incoming)
    WHERE a.fetched_at >= h.fetched_at OR (h.guid IS NULL AND is_incoming)
)
SELECT * EXCLUDE (entity), 2 * line_id + if(is_incoming, 0, 1) AS dump_seq,
       [struct_update(entity, guid := dump_seq::TEXT)] AS entities
FROM sides
