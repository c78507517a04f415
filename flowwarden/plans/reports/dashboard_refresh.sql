WITH ${entries},
newest AS (FROM entries WHERE run_id = (SELECT max(run_id) FROM report_files)),
totals AS (
    SELECT count(*) AS flows, count(*) FILTER (label = 'BENIGN') AS benign,
           count(*) FILTER (label <> 'BENIGN') AS attacks
    FROM flow_store
)
SELECT 'overview' AS section,
       unnest(['total_flows', 'feature_count', 'benign_count', 'attack_count',
               'benign_percent', 'attack_percent']) AS item,
       unnest([flows, 78, benign, attacks,
               100 * benign / nullif(flows, 0), 100 * attacks / nullif(flows, 0)]) AS figure
FROM totals
UNION ALL
SELECT 'attack_type', label, count(*) FROM flow_store WHERE label <> 'BENIGN' GROUP BY label
UNION ALL
SELECT 'confusion', item, coalesce(arg_max(figure, line_no), 0)
FROM (VALUES ('tn', 0, 0), ('fp', 0, 1), ('fn', 1, 0), ('tp', 1, 1)) AS cell(item, actual, predicted)
LEFT JOIN newest
    ON file_name = 'confusion_matrix.csv' AND wholes[1] = actual AND wholes[2] = predicted
GROUP BY item
UNION ALL
SELECT CASE file_name WHEN 'metrics.csv' THEN 'metric'
                      WHEN 'feature_importance.csv' THEN 'importance' ELSE 'training_seconds' END,
       cells[1], arg_max(figure, line_no)
FROM newest WHERE file_name <> 'confusion_matrix.csv' GROUP BY 1, 2
