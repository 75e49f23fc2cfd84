SELECT catalog_name, schema_name, level, count(*) AS n_objects,
       count(*) FILTER (description != '') AS n_described,
       count(*) FILTER (len(classifications) > n_endorsements) AS n_classified,
       count(*) FILTER (n_endorsements > 0) AS n_endorsed,
       count(*) FILTER (list_count(labels) > 0) AS n_labelled,
       n_described / n_objects AS described_share, n_classified / n_objects AS classified_share
FROM (
    SELECT *,
           len([c FOR c IN classifications IF c.typeName = 'MICROSOFT.POWERBI.ENDORSEMENT'])
               AS n_endorsements
    FROM source_objects
)
GROUP BY catalog_name, schema_name, level
