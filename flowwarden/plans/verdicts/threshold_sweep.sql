WITH trials AS (
    SELECT *, attack_probability > threshold_percent / 100::DOUBLE AS alarm
    FROM (SELECT *, unnest(range(101))::INT AS threshold_percent FROM flow_scores)
    WHERE binary_label IN (0, 1) AND attack_probability BETWEEN 0 AND 1
)
SELECT model_id, threshold_percent,
       count(*) FILTER (alarm AND binary_label = 1) AS true_positives,
       count(*) FILTER (alarm AND binary_label = 0) AS false_positives,
       count(*) FILTER (NOT alarm AND binary_label = 1) AS false_negatives,
       count(*) FILTER (NOT alarm AND binary_label = 0) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS alarm_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS attack_recall
FROM trials GROUP BY model_id, threshold_percent
