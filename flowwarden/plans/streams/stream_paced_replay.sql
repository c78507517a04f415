WITH ${positions}
SELECT dataset_row_index, flow_id, dataset_row_index // 500 AS due_second, label, source_file
FROM positions
