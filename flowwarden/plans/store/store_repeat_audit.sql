WITH flows AS (
    SELECT * EXCLUDE (record_id, processing_ts),
           count(*) AS copies, count(DISTINCT processing_ts) AS batches
    FROM flow_store GROUP BY ALL
)
SELECT source_file, sum(copies)::BIGINT AS stored_rows, count(*) AS distinct_flows,
       stored_rows - distinct_flows AS surplus_rows,
       count(*) FILTER (batches > 1) AS flows_in_several_batches, max(copies) AS most_copies
FROM flows GROUP BY source_file
