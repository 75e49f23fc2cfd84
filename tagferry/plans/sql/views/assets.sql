-- The entity of each hit read as the hit's type, and the columns of the tables among them.
SELECT h.hit_seq, r.*
FROM search_hits h JOIN readings r ON r.guid = h.id AND r.read_as = h.entityType
