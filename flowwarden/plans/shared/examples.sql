examples AS (
    SELECT record_id, [${features}]::DOUBLE[] AS features,
           (CASE WHEN label = 'BENIGN' THEN 0 ELSE 1 END)::DOUBLE AS binary_label,
           len(list_filter(features, lambda x: x IS NULL OR isnan(x))) = 0 AS complete
    FROM flow_store
)
