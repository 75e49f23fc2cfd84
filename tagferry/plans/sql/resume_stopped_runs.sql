SELECT run_id,
       row_number() OVER (
           PARTITION BY run_id ORDER BY phase, hit_seq, step, col_pos, sub_step, item_pos
       ) AS statement_no,
       hit_seq, statement
FROM run_hits JOIN plain_statements USING (hit_seq)
WHERE allowed AND run_mode = 'execute statements'
QUALIFY statement_no > statements_done
