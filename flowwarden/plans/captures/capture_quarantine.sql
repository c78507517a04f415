WITH ${records},
bad AS (
    SELECT file_id, line_no, count(*) AS bad_count, arg_min(column_name, field_no) AS leftmost
    FROM cells WHERE column_name <> 'Label' AND cell <> '' AND number IS NULL GROUP BY ALL
),
checked AS (
    SELECT *, len(string_split(line_text, ','))::INT AS field_count,
           CASE WHEN field_count < 79 THEN 'too_few_fields'
                WHEN field_count > 79 THEN 'too_many_fields'
                WHEN bad_count > 0 THEN 'not_a_number'
                WHEN raw_label = '' THEN 'missing_label' END AS reason
    FROM records LEFT JOIN bad USING (file_id, line_no)
)
SELECT file_id, line_no, reason, field_count, coalesce(bad_count, 0)::INT AS bad_fields,
       leftmost AS first_bad_column, line_text
FROM checked WHERE reason IS NOT NULL
