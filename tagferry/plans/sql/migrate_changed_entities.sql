-- read rival_hits as search_hits
-- read rival_dumps as entity_dumps
WITH lists AS (
    SELECT hit_seq, list((address, kind, tag_key, value) ORDER BY place) AS effects
    FROM planned_writes
    GROUP BY hit_seq
)
SELECT r.own_guid AS guid, r.action, phase, r.line_id AS hit_seq, step, col_pos, sub_step, item_pos,
       address.*, kind, tag_key, value
FROM rival_dumps r
JOIN planned_writes w ON w.hit_seq = r.dump_seq
JOIN lists incoming ON incoming.hit_seq = r.dump_seq
LEFT JOIN lists held ON held.hit_seq = r.dump_seq + 1
WHERE r.is_incoming AND incoming.effects IS DISTINCT FROM held.effects
