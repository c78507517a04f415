WITH ${entries},
steps AS (
    SELECT run_id, (row_number() OVER by_size)::INT AS step_no, cells[1] AS dataset_size,
           wholes[2] AS sample_rows, units, units - lag(units) OVER by_size AS increase
    FROM entries WHERE file_name = 'scalability_results.csv'
    WINDOW by_size AS (PARTITION BY run_id ORDER BY wholes[2], line_no)
),
rounded AS (
    SELECT *, list_transform(
        [{n: units, step: 10000000000000}, {n: units, step: 600000000000000},
         {n: increase, step: 10000000000000}],
        lambda f: sign(f.n) * ((abs(f.n) + f.step // 2) // f.step
                               - (abs(f.n) % (2 * f.step) = f.step // 2)::INT) / 100) AS figures
    FROM steps
)
SELECT run_id, step_no, dataset_size, sample_rows, figures[1] AS training_seconds,
       figures[2] AS training_minutes, figures[3] AS increase_seconds
FROM rounded
