${headers},
records AS (
    SELECT file_id, file_name AS source_file, line_no, line_text,
           split_part(line_text, ',', label_place) AS raw_label,
           trim(regexp_replace(regexp_replace(raw_label, '[^\x00-\x7F]+', ' - ', 'g'),
                               '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS label
    FROM capture_lines JOIN capture_files USING (file_id) JOIN regular_files USING (file_id)
    WHERE trim(line_text, ' ') <> '' AND line_text <> header_text
),
cells AS (
    SELECT file_id, source_file, line_no, raw_label, label, field_no, column_name,
           split_part(line_text, ',', field_no + 1) AS cell,
           CASE WHEN regexp_full_match(cell, ${number}) THEN TRY_CAST(cell AS DOUBLE) END AS number
    FROM records JOIN header_names USING (file_id)
)
