${fields},
expected_names AS (SELECT source_name FROM fields WHERE feature_no <= 78),
raw_names AS (
    SELECT file_id,
           unnest(string_split(header_text, ',')) AS raw_name,
           generate_subscripts(string_split(header_text, ','), 1) - 1 AS field_no
    FROM capture_files
),
trimmed_names AS (
    SELECT *,
           trim(raw_name || CASE WHEN count(*) OVER (PARTITION BY file_id, lower(raw_name)) > 1
                                 THEN field_no::VARCHAR ELSE '' END,
                ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM raw_names
),
header_names AS (
    SELECT file_id, field_no, raw_name,
           CASE WHEN nth > 1 THEN trimmed || '_' || nth ELSE trimmed END AS column_name
    FROM (SELECT *, row_number() OVER (PARTITION BY file_id, trimmed ORDER BY field_no) AS nth
          FROM trimmed_names)
),
regular_files AS (
    SELECT file_id, max(field_no + 1) FILTER (column_name = 'Label') AS label_place
    FROM header_names LEFT JOIN expected_names ON column_name = source_name
    GROUP BY file_id
    HAVING count(*) = 79 AND count(DISTINCT source_name) = 79
)
