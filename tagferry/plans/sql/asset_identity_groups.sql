WITH RECURSIVE sightings AS (
    SELECT *
    FROM search_hits JOIN route_hits USING (hit_seq)
    WHERE outcome = 'routed' AND id IS NOT NULL
), links AS (
    SELECT DISTINCT a.id, b.id AS other
    FROM (SELECT DISTINCT id, qualifiedName FROM sightings) a
    JOIN (SELECT DISTINCT id, qualifiedName FROM sightings) b USING (qualifiedName)
), reach AS (
    SELECT id, id AS other FROM sightings
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
), members AS (
    SELECT id, min(other) AS group_id FROM reach GROUP BY id
)
SELECT *
FROM members
JOIN (
    SELECT group_id, count(DISTINCT id) AS n_ids, count(DISTINCT qualifiedName) AS n_paths,
           last(id ORDER BY found_at, hit_seq) AS latest_id
    FROM sightings JOIN members USING (id)
    GROUP BY group_id
) USING (group_id)
