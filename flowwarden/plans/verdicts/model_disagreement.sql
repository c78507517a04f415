WITH latest AS (
    SELECT model_id, record_id, prediction, prediction = binary_label AS correct
    FROM flow_scores WHERE binary_label IN (0, 1) AND prediction IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY model_id, record_id
                               ORDER BY scored_at DESC, prediction DESC, binary_label DESC) = 1
)
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS shared_flows,
       count(*) FILTER (a.prediction <> b.prediction) AS different_predictions,
       count(*) FILTER (a.correct AND b.correct) AS both_right,
       count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
       count(*) FILTER (NOT a.correct AND b.correct) AS only_b_right,
       count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong
FROM latest AS a JOIN latest AS b ON a.record_id = b.record_id AND a.model_id < b.model_id
GROUP BY ALL
