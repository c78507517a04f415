WITH ${messages}, ${positions},
missing AS (
    SELECT dataset_row_index AS position, position - row_number() OVER (ORDER BY flow_id) AS run
    FROM positions ANTI JOIN messages ON dataset_row_index = row_index
)
SELECT min(position) AS skip_rows, max(position) AS last_index, count(*) AS limit_rows,
       max(position) + 1 = (SELECT count(*) FROM positions) AS is_tail
FROM missing GROUP BY run
