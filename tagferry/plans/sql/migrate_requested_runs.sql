SELECT r.run_id, r.run_mode IS NOT DISTINCT FROM 'execute statements' AS executes,
       count(h.hit_seq) AS n_hits,
       count(*) FILTER (allowed) AS n_allowed,
       count(*) FILTER (allowed AND NOT handled) AS n_unsupported,
       coalesce(sum(n) FILTER (allowed), 0)::BIGINT AS n_statements,
       if(executes, n_statements, 0) AS n_executed
FROM run_requests r
LEFT JOIN run_hits h USING (run_id)
LEFT JOIN (SELECT hit_seq, count(*) AS n FROM planned_changes GROUP BY hit_seq) USING (hit_seq)
GROUP BY r.run_id, r.run_mode
