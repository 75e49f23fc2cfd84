SELECT crawl_root, date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_dumps,
       count(*) - count(guid) AS n_empty, count(*) FILTER (is_table) AS n_tables,
       coalesce(sum(n) FILTER (is_table), 0)::BIGINT AS n_references
FROM (
    SELECT DISTINCT dump_seq, crawl_root, fetched_at, entities[1].guid AS guid,
           guid IS NOT NULL AND entities[1].typeName = 'azure_synapse_dedicated_sql_table'
               AS is_table,
           len(entities[1].relationshipAttributes.columns) AS n
    FROM entity_dumps
)
GROUP BY ALL
