WITH incoming AS (
    SELECT entities[1].guid AS guid, fetched_at, entities[1] AS entity
    FROM exported_dumps
    WHERE guid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY guid ORDER BY fetched_at DESC, dump_seq DESC) = 1
), merged AS (
    SELECT guid,
           CASE
               WHEN s.guid IS NULL THEN 'inserted'
               WHEN i.guid IS NULL THEN 'kept'
               WHEN i.fetched_at >= s.fetched_at THEN 'updated'
               ELSE 'stale'
           END AS action,
           greatest(s.fetched_at, i.fetched_at) AS as_of,
           if(action IN ('inserted', 'updated'), i.entity, s.entity) AS winner
    FROM current_dumps s FULL JOIN incoming i USING (guid)
)
SELECT guid, action, as_of, winner.attributes.name AS name,
       winner.attributes.userDescription AS description,
       coalesce(len(winner.relationshipAttributes.columns), 0)::INTEGER AS n_references
FROM merged
