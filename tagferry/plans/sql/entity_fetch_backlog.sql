WITH wanted AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS n_hits
    FROM search_hits JOIN route_hits USING (hit_seq)
    WHERE outcome = 'routed' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY found_at DESC, hit_seq DESC) = 1
)
SELECT id, hit_seq, entity_type, qualifiedName AS qualified_name, n_hits,
       CASE
           WHEN guid IS NULL THEN 'never_fetched'
           WHEN found_at > fetched_at AND entity.typeName IS DISTINCT FROM entity_type
               THEN 'other_type'
           WHEN found_at > fetched_at AND qualifiedName IS NOT NULL
               AND entity.attributes.qualifiedName IS DISTINCT FROM qualifiedName THEN 'moved'
       END AS reason
FROM wanted LEFT JOIN current_dumps ON guid = id
WHERE reason IS NOT NULL
