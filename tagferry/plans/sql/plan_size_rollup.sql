SELECT CASE grouping(catalog_name, schema_name)
           WHEN 0 THEN 'schema' WHEN 1 THEN 'catalog' ELSE 'total'
       END AS grain,
       catalog_name, schema_name,
       count(*) FILTER (kind = 'labels') AS n_labels,
       count(*) FILTER (kind = 'endorsement') AS n_endorsements,
       count(*) FILTER (kind = 'classifications') AS n_classifications,
       count(*) FILTER (kind = 'comment') AS n_comments,
       count(*) AS n_statements, count(DISTINCT address) AS n_addresses
FROM (SELECT address.*, address, kind FROM planned_changes)
GROUP BY ROLLUP (catalog_name, schema_name)
HAVING grouping(schema_name) = 1 OR schema_name IS NOT NULL
