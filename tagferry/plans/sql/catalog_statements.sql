SELECT hit_seq, step, item_pos, statement FROM plain_statements WHERE level = 'catalog'
