WITH ${examples}
SELECT record_id, features, binary_label FROM examples WHERE complete
