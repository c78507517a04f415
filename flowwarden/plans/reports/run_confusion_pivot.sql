WITH ${entries},
classes AS (
    SELECT run_id, file_name, unnest([0, 1]) AS actual
    FROM report_files WHERE file_name = 'confusion_matrix.csv'
)
SELECT run_id, ['BENIGN', 'ATTACK'][actual + 1] AS actual_class,
       coalesce(arg_max(wholes[3], line_no) FILTER (wholes[1] = actual AND wholes[2] = 0), 0)
           AS predicted_benign,
       coalesce(arg_max(wholes[3], line_no) FILTER (wholes[1] = actual AND wholes[2] = 1), 0)
           AS predicted_attack
FROM classes LEFT JOIN entries USING (run_id, file_name) GROUP BY run_id, actual
