WITH RECURSIVE ${messages},
scorable AS (
    SELECT [partition_no, offset_no] AS id,
           list(TRY_CAST(content AS DOUBLE) ORDER BY feature_no) AS features
    FROM declared_members
    WHERE feature_no < 78 AND well_typed AND NOT isnan(TRY_CAST(content AS DOUBLE))
    GROUP BY partition_no, offset_no HAVING count(*) = 78
),
${votes}
SELECT partition_no, offset_no, broker_ts, destination_port, label, avg(vote) AS attack_probability
FROM messages JOIN votes ON id = [partition_no, offset_no]
GROUP BY ALL HAVING round(avg(vote), 9) > 0.5
