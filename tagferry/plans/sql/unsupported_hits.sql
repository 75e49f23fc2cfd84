SELECT run_id, hit_seq, entityType AS entity_type,
       'Unsupported Entity Type found --> ' || entityType AS message
FROM run_hits
WHERE allowed AND NOT handled
