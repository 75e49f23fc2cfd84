SELECT hit_seq, col_pos, sub_step, item_pos, statement FROM plain_statements WHERE step = 5
