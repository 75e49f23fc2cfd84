-- read exported_hits as search_hits
-- read exported_dumps as entity_dumps
SELECT phase, hit_seq, step, col_pos, sub_step, item_pos, statement FROM plain_statements
