WITH ${records},
totals AS (
    SELECT file_id, file_name, count(line_no) AS lines_read,
           count(*) FILTER (trim(line_text, ' ') = '' OR line_text = header_text) AS skipped_lines
    FROM capture_files LEFT JOIN capture_lines USING (file_id) GROUP BY ALL
)
SELECT file_id, file_name AS source_file,
       file_id IN (SELECT file_id FROM regular_files) AS regular_file,
       lines_read, skipped_lines,
       lines_read - skipped_lines - count(line_no) AS rejected_records,
       count(*) FILTER (raw_label = '') AS dropped_records,
       count(*) FILTER (raw_label <> '') AS kept_records
FROM totals LEFT JOIN records USING (file_id)
GROUP BY file_id, file_name, lines_read, skipped_lines
