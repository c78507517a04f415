WITH ${fields}, ${examples},
variables AS (
    SELECT feature_no, feature FROM fields WHERE feature_no < 78 UNION ALL SELECT 78, 'binary_label'
),
used AS (
    SELECT record_id, list_append(features, binary_label) AS vector FROM examples
    WHERE len(list_filter(features, lambda x: isfinite(x))) = 78
),
used_values AS (SELECT record_id, unnest(vector) AS value, unnest(range(79)) AS place FROM used),
coefficients AS (
    SELECT a.place AS place_a, b.place AS place_b,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM used_values AS a JOIN used_values AS b ON a.record_id = b.record_id AND a.place < b.place
    GROUP BY 1, 2
)
SELECT a.feature AS feature_a, b.feature AS feature_b, correlation,
       (SELECT count(*) FROM used) AS rows_used
FROM variables AS a JOIN variables AS b ON a.feature_no < b.feature_no
LEFT JOIN coefficients ON place_a = a.feature_no AND place_b = b.feature_no
