SELECT run_id, hit_seq, substr(qualifiedName, length(root) + 1) AS remainder,
       (len(string_split(remainder, '/')) - 1)::INTEGER AS depth
FROM run_hits
