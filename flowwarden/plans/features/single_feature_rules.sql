WITH ${feature_values},
histogram AS (
    SELECT feature, value, count(*) FILTER (binary_label = 1) AS attacks,
           count(*) FILTER (binary_label = 0) AS benign
    FROM feature_values WHERE isfinite(value) GROUP BY ALL
),
candidates AS (
    SELECT feature, value,
           sum(attacks) OVER whole AS all_attacks, sum(benign) OVER whole AS all_benign,
           all_attacks - sum(attacks) OVER up_to AS attacks_above,
           all_benign - sum(benign) OVER up_to AS benign_above,
           abs(attacks_above * all_benign - benign_above * all_attacks) AS numerator
    FROM histogram
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, value AS threshold, numerator / (all_attacks * all_benign) AS separation,
       attacks_above::BIGINT AS attacks_above, benign_above::BIGINT AS benign_above
FROM candidates WHERE all_attacks > 0 AND all_benign > 0
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY numerator DESC, value) = 1
