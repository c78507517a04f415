report_lines AS (
    SELECT run_id, file_name, string_split(unnest(lines), ',') AS cells,
           generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM report_files)
),
entries AS (
    SELECT *
    FROM (
        SELECT *,
               list_transform(cells, lambda cell: CASE
                   WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *') THEN TRY_CAST(cell AS BIGINT)
               END) AS wholes,
               CASE WHEN regexp_full_match(cells[-1], ${number})
                    THEN TRY_CAST(cells[-1] AS DOUBLE) END AS figure,
               -- The last field as written, in units of 10^-15.
               (TRY_CAST(cells[-1] AS DECIMAL(22, 15)) * 1000000000000000::DECIMAL(16, 0))::HUGEINT
                   AS units
        FROM report_lines WHERE line_no > 1
    )
    WHERE isfinite(figure) AND CASE file_name
        WHEN 'metrics.csv' THEN len(cells) = 2
        WHEN 'feature_importance.csv' THEN len(cells) = 2
        WHEN 'confusion_matrix.csv' THEN len(cells) = 3 AND list_count(wholes) = 3
        WHEN 'scalability_results.csv' THEN len(cells) = 3 AND wholes[2] IS NOT NULL
    END
)
