WITH faults AS (
    SELECT run_id, count(*) AS n, count(DISTINCT hit_seq) AS n_hits, min(hit_seq) AS first_hit_seq,
           first(reason ORDER BY hit_seq, reason) AS first_reason
    FROM run_hits JOIN input_rejects USING (hit_seq)
    WHERE allowed
    GROUP BY run_id
), scripts AS (
    SELECT run_id, count(*) AS n
    FROM run_hits JOIN planned_changes USING (hit_seq)
    WHERE allowed
    GROUP BY run_id
)
SELECT run_id, if(f.n > 0, 'blocked', 'passed') AS status, coalesce(f.n, 0) AS n_rejects,
       coalesce(f.n_hits, 0) AS n_bad_hits, first_hit_seq, first_reason,
       if(f.n > 0, 0, coalesce(s.n, 0)) AS n_released
FROM run_requests LEFT JOIN faults f USING (run_id) LEFT JOIN scripts s USING (run_id)
