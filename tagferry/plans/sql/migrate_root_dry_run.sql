SELECT phase, hit_seq, step, col_pos, sub_step, item_pos, statement
FROM plain_statements JOIN search_hits USING (hit_seq)
WHERE starts_with(qualifiedName || '/', 'mssql://dw1.example/')
