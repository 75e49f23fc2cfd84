SELECT hit_seq,
       CASE
           WHEN d.guid IS NULL THEN 'missing'
           WHEN entity.typeName = entityType THEN 'ok'
           ELSE 'other_type'
       END AS status,
       dump_seq, entity.attributes.name AS name,
       (SELECT count(*) FROM fetches f WHERE f.guid = h.id) AS n_dumps,
       if(d.guid IS NULL, NULL, entity.attributes.qualifiedName IS DISTINCT FROM h.qualifiedName)
           AS path_differs
FROM search_hits h
JOIN route_hits USING (hit_seq)
LEFT JOIN current_dumps d ON d.guid = h.id
WHERE outcome = 'routed'
