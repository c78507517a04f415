WITH ${messages},
${examples},
both_sides AS (
    SELECT false AS is_live, feature, value
    FROM (SELECT unnest(features) AS value, unnest(range(78)) AS feature_no FROM examples)
    JOIN fields USING (feature_no)
    UNION ALL
    SELECT true, feature, TRY_CAST(content AS DOUBLE)
    FROM declared_members WHERE well_typed AND feature_no < 78
),
bins AS (
    SELECT feature, sign(value) * length(bin(floor(least(abs(value), 9e18))::BIGINT)) AS bin_no,
           count(*) FILTER (NOT is_live) AS trained, count(*) FILTER (is_live) AS live
    FROM both_sides WHERE isfinite(value) GROUP BY ALL
),
shares AS (
    SELECT *, (trained + 0.5) / sum(trained + 0.5) OVER (PARTITION BY feature) AS p,
           (live + 0.5) / sum(live + 0.5) OVER (PARTITION BY feature) AS q
    FROM bins
)
SELECT feature, sum(trained)::BIGINT AS trained_values, sum(live)::BIGINT AS live_values,
       sum((q - p) * ln(q / p)) AS stability_index, stability_index > 0.25 AS drifted
FROM shares GROUP BY feature HAVING trained_values > 0 AND live_values > 0
