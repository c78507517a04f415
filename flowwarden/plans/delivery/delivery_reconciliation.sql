WITH ${messages}, ${positions},
arrived AS (
    SELECT row_index, label, source_file,
           list_transform(names, lambda name: content[name]::DOUBLE) AS features
    FROM (SELECT *, (SELECT list(feature ORDER BY feature_no)[:78] FROM fields) AS names
          FROM messages WHERE row_index IS NOT NULL)
),
sent AS (
    SELECT dataset_row_index AS row_index, flow_id, label, source_file,
           [${features}]::DOUBLE[] AS features
    FROM positions
)
SELECT row_index AS dataset_row_index, flow_id, count(arrived.row_index) AS deliveries,
       count(arrived.row_index) FILTER (flow_id IS NOT NULL AND (
           arrived.features IS DISTINCT FROM sent.features
           OR arrived.label IS DISTINCT FROM sent.label
           OR arrived.source_file IS DISTINCT FROM sent.source_file)) AS altered_deliveries,
       CASE WHEN flow_id IS NULL THEN 'unknown' WHEN deliveries = 0 THEN 'missing'
            WHEN altered_deliveries > 0 THEN 'altered' WHEN deliveries > 1 THEN 'repeated'
            ELSE 'ok' END AS status
FROM sent FULL JOIN arrived USING (row_index) GROUP BY 1, 2
