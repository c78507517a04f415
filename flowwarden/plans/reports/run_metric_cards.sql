WITH ${entries},
cards AS (
    SELECT run_id,
           unnest(['accuracy', 'weighted_precision', 'weighted_recall', 'weighted_f1']) AS metric
    FROM report_files WHERE file_name = 'metrics.csv'
),
figures AS (
    SELECT run_id, cells[1] AS metric, figure, 100000000000 AS step,
           (abs(units) + step // 2) // step - (abs(units) % (2 * step) = step // 2)::INT AS points
    FROM entries WHERE file_name = 'metrics.csv'
    QUALIFY row_number() OVER (PARTITION BY run_id, cells[1] ORDER BY line_no DESC) = 1
)
SELECT run_id, metric, figure AS metric_value,
       CASE WHEN figure < 0 AND points > 0 THEN '-' ELSE '' END
       || (points // 100) || '.' || lpad((points % 100)::VARCHAR, 2, '0') || '%' AS card_text
FROM cards LEFT JOIN figures USING (run_id, metric)
