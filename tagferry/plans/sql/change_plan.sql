SELECT phase, hit_seq, step, col_pos, sub_step, item_pos, address.*, kind, tag_key, value
FROM planned_writes
