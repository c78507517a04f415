SELECT model_id, to_timestamp(floor(epoch(scored_at) / 3600) * 3600) AS hour_start,
       count(*) AS verdicts,
       count(*) FILTER (binary_label = 0 AND prediction = 1) AS false_alarms,
       count(*) FILTER (binary_label = 1 AND prediction = 0) AS misses,
       (verdicts - false_alarms - misses) / verdicts AS accuracy
FROM (SELECT DISTINCT * FROM flow_scores)
WHERE binary_label IN (0, 1) AND prediction IN (0, 1) GROUP BY 1, 2
