SELECT line_id,
       CASE
           WHEN document IS NULL THEN 'corrupt'
           WHEN id || qualifiedName || entityType IS NULL THEN 'incomplete'
           ELSE 'ok'
       END AS status,
       id, qualifiedName AS qualified_name, entityType AS entity_type
FROM export_documents LEFT JOIN exported_hits ON hit_seq = line_id
WHERE kind = 'hit'
