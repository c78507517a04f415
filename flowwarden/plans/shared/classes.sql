class_counts AS (
    SELECT model_id, class_no,
           count(*) FILTER (binary_label = class_no) AS actual_flows,
           count(*) FILTER (prediction = class_no) AS predicted_flows,
           count(*) FILTER (binary_label = class_no AND prediction = class_no) AS hits
    FROM (SELECT *, unnest([0, 1]) AS class_no FROM flow_scores)
    WHERE binary_label IN (0, 1) AND prediction IN (0, 1)
    GROUP BY ALL
),
classes AS (
    SELECT *,
           coalesce(hits / nullif(predicted_flows, 0), 0) AS class_precision,
           coalesce(hits / nullif(actual_flows, 0), 0) AS class_recall,
           coalesce(2 * class_precision * class_recall
                    / nullif(class_precision + class_recall, 0), 0) AS class_f1
    FROM class_counts
)
