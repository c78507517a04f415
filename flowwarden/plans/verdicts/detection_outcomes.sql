SELECT model_id,
       count(*) FILTER (binary_label = 0 AND prediction = 0) AS true_negatives,
       count(*) FILTER (binary_label = 0 AND prediction = 1) AS false_positives,
       count(*) FILTER (binary_label = 1 AND prediction = 0) AS false_negatives,
       count(*) FILTER (binary_label = 1 AND prediction = 1) AS true_positives,
       count(*) - true_negatives - false_positives - false_negatives - true_positives AS unjudged,
       false_positives / nullif(false_positives + true_negatives, 0) AS false_alarm_rate,
       false_negatives / nullif(false_negatives + true_positives, 0) AS miss_rate
FROM flow_scores GROUP BY model_id
