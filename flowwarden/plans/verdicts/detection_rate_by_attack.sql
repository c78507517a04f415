WITH attacks AS (
    SELECT record_id, label AS attack_type, count(*) OVER (PARTITION BY label) AS flows_stored
    FROM flow_store WHERE label <> 'BENIGN'
)
SELECT model_id, attack_type, count(*) AS verdicts, count(*) FILTER (prediction = 1) AS detected,
       avg(prediction) AS detection_rate, count(DISTINCT record_id) AS flows_scored, flows_stored
FROM flow_scores JOIN attacks USING (record_id) WHERE prediction IN (0, 1) GROUP BY ALL
