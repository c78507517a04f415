WITH ports AS (
    SELECT model_id, destination_port, count(*) AS benign_verdicts,
           count(*) FILTER (prediction = 1) AS false_alarms, avg(prediction) AS false_alarm_rate
    FROM flow_scores JOIN flow_store USING (record_id)
    WHERE binary_label = 0 AND prediction IN (0, 1) AND destination_port IS NOT NULL
    GROUP BY ALL
)
SELECT model_id,
       (row_number() OVER (PARTITION BY model_id ORDER BY false_alarms DESC, destination_port))::INT
           AS place,
       * EXCLUDE (model_id)
FROM ports WHERE false_alarms > 0 QUALIFY place <= 20
