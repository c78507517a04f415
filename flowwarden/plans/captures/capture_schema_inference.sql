WITH ${records},
widths AS (
    SELECT file_id, column_name, count(*) AS filled,
           max(CASE WHEN digits AND TRY_CAST(cell AS INT) IS NOT NULL THEN 1
                    WHEN digits AND TRY_CAST(cell AS BIGINT) IS NOT NULL THEN 2
                    WHEN number IS NOT NULL THEN 3 ELSE 4 END) AS width
    FROM (SELECT *, regexp_full_match(cell, ' *[+-]?[0-9]+ *') AS digits FROM cells)
    WHERE cell <> '' GROUP BY ALL
)
SELECT file_id, column_name, coalesce(filled, 0) AS filled_fields,
       ['int', 'bigint', 'double', 'string'][width] AS inferred_type,
       ['int', 'bigint', 'double', 'string'][max(width) OVER (PARTITION BY column_name)]
           AS unified_type
FROM header_names JOIN regular_files USING (file_id) LEFT JOIN widths USING (file_id, column_name)
