SELECT model_id, binary_label::INT AS actual, prediction::INT AS predicted, count(*) AS flows
FROM flow_scores WHERE binary_label IN (0, 1) AND prediction IN (0, 1) GROUP BY ALL
