WITH ${feature_values}
SELECT feature, feature_no,
       count(record_id) FILTER (value IS NULL) AS null_values,
       count(*) FILTER (isnan(value)) AS nan_values,
       count(*) FILTER (isinf(value)) AS infinite_values,
       count(*) FILTER (isfinite(value)) AS finite_values,
       count(*) FILTER (isfinite(value) AND value < 0) AS negative_values,
       null_values + nan_values > 0 AS blocks_training,
       count(DISTINCT value) FILTER (isfinite(value)) < 2 AS is_constant
FROM fields LEFT JOIN feature_values USING (feature, feature_no)
WHERE feature_no < 78 GROUP BY feature, feature_no
