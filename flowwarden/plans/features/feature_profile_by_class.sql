WITH ${feature_values}
SELECT feature, binary_label, count(finite) AS finite_values, min(finite) AS min_value,
       max(finite) AS max_value, avg(finite) AS mean_value, stddev_samp(finite) AS std_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite FROM feature_values)
GROUP BY ALL
