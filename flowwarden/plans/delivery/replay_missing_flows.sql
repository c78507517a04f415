WITH ${messages}, ${positions}
SELECT dataset_row_index, flow_id, destination_port, label, source_file
FROM positions ANTI JOIN (SELECT row_index FROM messages) ON dataset_row_index = row_index
