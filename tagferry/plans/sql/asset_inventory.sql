SELECT hit_seq, col_pos, own_guid AS guid, address.*, description, data_type, length,
       if(level = 'column', 0, list_count(labels))::INTEGER AS n_labels,
       len(classifications)::INTEGER AS n_classifications
FROM assets
