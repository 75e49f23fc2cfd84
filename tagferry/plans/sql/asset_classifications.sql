SELECT hit_seq, level, col_pos, item_pos, type_name, is_endorsement,
       if(is_endorsement, if(level = 'column', 'Certified', endorsement), NULL) AS endorsement,
       display_name
FROM search_hits h JOIN reading_classifications c ON c.guid = h.id AND c.read_as = h.entityType
