WITH ${messages}
SELECT json_key,
       CASE WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_kind = 'VARCHAR' THEN 'string' ELSE lower(json_kind) END AS value_kind,
       source_name IS NOT NULL AS declared, count(*) AS messages
FROM members LEFT JOIN fields ON json_key = source_name GROUP BY ALL
UNION ALL
SELECT * FROM (
    SELECT source_name, 'missing', true,
           (SELECT count(*) FROM texts WHERE readable) - count(json_key) AS lacking
    FROM fields LEFT JOIN members ON json_key = source_name GROUP BY source_name
) WHERE lacking > 0
