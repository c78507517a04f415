WITH ranked AS (
    SELECT model_id, binary_label,
           avg(binary_label) OVER (PARTITION BY model_id ORDER BY attack_probability DESC)
               AS precision_here,
           sum(1 - binary_label) OVER (PARTITION BY model_id ORDER BY attack_probability)
           - sum(1 - binary_label) OVER (PARTITION BY model_id, attack_probability) / 2 AS wins
    FROM flow_scores WHERE binary_label IN (0, 1) AND attack_probability BETWEEN 0 AND 1
)
SELECT model_id, count(*) FILTER (binary_label = 1) AS attack_rows,
       count(*) FILTER (binary_label = 0) AS benign_rows,
       sum(wins * binary_label) / nullif(attack_rows * benign_rows, 0) AS roc_auc,
       avg(precision_here) FILTER (binary_label = 1) AS average_precision
FROM ranked GROUP BY model_id
