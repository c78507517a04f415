SELECT model_id, least(floor(attack_probability * 10), 9)::INT + 1 AS bin_no,
       count(*) AS verdicts,
       avg(attack_probability) AS mean_probability,
       avg(binary_label) AS attack_share,
       avg((attack_probability - binary_label) ** 2) AS brier_score
FROM flow_scores
WHERE binary_label IN (0, 1) AND attack_probability BETWEEN 0 AND 1
GROUP BY ALL
