WITH ${messages}, ${positions}
SELECT dataset_row_index, flow_id, destination_port, label, source_file
FROM positions WHERE dataset_row_index > (SELECT coalesce(max(row_index), -1) FROM messages)
