WITH ${entries}
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY figure, line_no))::INT AS bar_no,
       cells[1] AS feature, figure AS importance,
       count(DISTINCT run_id) OVER (PARTITION BY cells[1]) AS runs_listing
FROM entries WHERE file_name = 'feature_importance.csv'
