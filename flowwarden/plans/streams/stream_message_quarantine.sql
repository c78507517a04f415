WITH ${messages},
mistyped AS (
    SELECT partition_no, offset_no, arg_min(json_key, feature_no) AS first_mistyped_key
    FROM declared_members WHERE NOT well_typed GROUP BY ALL
)
SELECT partition_no, offset_no,
       CASE WHEN payload_text IS NULL THEN 'null_payload' WHEN NOT readable THEN 'unreadable'
            ELSE 'mistyped' END AS reason,
       first_mistyped_key, payload_text
FROM texts LEFT JOIN mistyped USING (partition_no, offset_no)
WHERE NOT readable OR first_mistyped_key IS NOT NULL
