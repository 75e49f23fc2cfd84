WITH names AS (
    SELECT guid,
           translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS name,
           max(len([c FOR c IN classifications
                    IF c.typeName IS DISTINCT FROM 'MICROSOFT.POWERBI.ENDORSEMENT'])) > 0
               AS classified,
           count(*) OVER (PARTITION BY guid) AS size
    FROM source_objects
    WHERE level = 'column'
    GROUP BY guid, name
    QUALIFY size >= 8
)
SELECT a.guid AS guid_a, b.guid AS guid_b, count(*)::INTEGER AS n_shared,
       (a.size + b.size - count(*))::INTEGER AS n_union,
       count(*) FILTER (a.classified != b.classified)::INTEGER AS n_conflicts
FROM names a JOIN names b ON a.name = b.name AND a.guid < b.guid
GROUP BY a.guid, b.guid, a.size, b.size
HAVING 5 * n_shared >= 4 * n_union
