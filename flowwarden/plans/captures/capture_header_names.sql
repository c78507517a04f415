WITH ${headers}
SELECT file_id, field_no::INT AS field_no, raw_name, column_name,
       count(*) OVER (PARTITION BY file_id, column_name) > 1 AS still_repeated,
       column_name IN (FROM expected_names) AS expected,
       file_id IN (SELECT file_id FROM regular_files) AS regular_file
FROM header_names
