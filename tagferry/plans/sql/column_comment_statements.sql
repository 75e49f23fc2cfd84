SELECT hit_seq, col_pos, statement FROM plain_statements WHERE step = 6
