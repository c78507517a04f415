SELECT source_file, label, count(*) AS flows,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS percent_of_file,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY label) AS percent_of_label,
       min(processing_ts) AS first_stored, max(processing_ts) AS last_stored
FROM flow_store GROUP BY source_file, label
