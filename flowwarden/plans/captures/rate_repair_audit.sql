WITH ${records},
durations AS (
    SELECT file_id, line_no, number AS duration FROM cells WHERE column_name = 'Flow Duration'
)
SELECT source_file, feature AS rate_column,
       count(*) FILTER (isfinite(number)) AS finite_values,
       count(*) FILTER (cell = '') AS empty_values,
       count(*) FILTER (isnan(number)) AS nan_values,
       count(*) FILTER (isinf(number) AND number > 0) AS positive_infinite,
       count(*) FILTER (isinf(number) AND number < 0) AS negative_infinite,
       count(*) FILTER (cell <> '' AND number IS NULL) AS junk_values,
       count(*) FILTER (isfinite(number) IS NOT TRUE) AS repaired,
       count(*) FILTER (isfinite(number) IS NOT TRUE AND duration = 0) AS repaired_zero_duration
FROM cells JOIN fields ON column_name = source_name JOIN durations USING (file_id, line_no)
WHERE raw_label <> '' AND feature IN ('flow_bytes_s', 'flow_packets_s')
GROUP BY ALL
