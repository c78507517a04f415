WITH ${positions}
SELECT (dataset_row_index // (SELECT (count(*) + 2) // 3 FROM positions) + 1)::INT AS chunk_no,
       min(dataset_row_index) AS skip_rows, count(*) AS sent_rows,
       max(dataset_row_index) AS last_index, max(dataset_row_index) + 1 AS next_skip,
       min(flow_id) AS first_flow_id, max(flow_id) AS last_flow_id,
       count(*) FILTER (label <> 'BENIGN') AS attack_flows
FROM positions GROUP BY 1
