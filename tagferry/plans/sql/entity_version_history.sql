WITH contents AS (
    SELECT guid, dump_seq, fetched_at, entity.attributes.name AS name,
           entity.attributes.qualifiedName AS qualified_name,
           (name, qualified_name, entity.attributes.userDescription, coalesce(entity.labels, []),
            [[c.typeName, c.attributes.endorsement] FOR c IN coalesce(entity.classifications, [])])
               AS content
    FROM fetches
), openings AS (
    SELECT *, row_number() OVER timeline AS place, count(*) OVER (PARTITION BY guid) AS n_fetches
    FROM contents
    WINDOW timeline AS (PARTITION BY guid ORDER BY fetched_at, dump_seq)
    QUALIFY content IS DISTINCT FROM lag(content) OVER timeline
)
SELECT guid, (row_number() OVER versions)::INTEGER AS version, dump_seq, fetched_at AS valid_from,
       lead(fetched_at) OVER versions AS valid_to, name, qualified_name,
       coalesce(lead(place) OVER versions, n_fetches + 1) - place AS n_dumps
FROM openings
WINDOW versions AS (PARTITION BY guid ORDER BY place)
