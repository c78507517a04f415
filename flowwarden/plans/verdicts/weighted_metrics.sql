WITH ${classes},
detectors AS (
    SELECT model_id, sum(hits) / sum(actual_flows) AS accuracy,
           sum(class_precision * actual_flows) / sum(actual_flows) AS weighted_precision,
           sum(class_recall * actual_flows) / sum(actual_flows) AS weighted_recall,
           sum(class_f1 * actual_flows) / sum(actual_flows) AS weighted_f1
    FROM classes GROUP BY model_id
)
SELECT * FROM detectors
UNPIVOT (metric_value FOR metric IN (accuracy, weighted_precision, weighted_recall, weighted_f1))
