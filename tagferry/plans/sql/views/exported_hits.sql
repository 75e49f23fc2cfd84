-- The readable hit lines in the shape of search hits.
SELECT line_id AS hit_seq, document ->> 'id' AS id, document ->> 'qualifiedName' AS qualifiedName,
       document ->> 'entityType' AS entityType
FROM export_documents
WHERE kind = 'hit' AND document IS NOT NULL
