WITH ${classes}
SELECT model_id, ['BENIGN', 'ATTACK'][class_no + 1] AS class_name, * EXCLUDE (model_id, class_no)
FROM classes
