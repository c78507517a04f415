${fields},
${examples},
feature_values AS (
    SELECT record_id, binary_label, feature_no, feature, value
    FROM (SELECT record_id, binary_label, unnest(features) AS value, unnest(range(78)) AS feature_no
          FROM examples)
    JOIN fields USING (feature_no)
)
