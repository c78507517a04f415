SELECT make_timestamp(epoch_us(processing_ts))::DATE AS stored_day, count(*) AS stored_rows,
       count(DISTINCT processing_ts) AS batches, count(*) FILTER (label <> 'BENIGN') AS attack_rows,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM flow_store GROUP BY 1
