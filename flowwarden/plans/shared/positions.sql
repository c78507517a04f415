positions AS (
    SELECT row_number() OVER (ORDER BY flow_id) - 1 AS dataset_row_index, * FROM unified_flows
)
