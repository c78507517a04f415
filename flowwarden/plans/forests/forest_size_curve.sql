WITH RECURSIVE ${fields}, ${examples},
scorable AS (SELECT record_id AS id, features, binary_label FROM examples WHERE complete),
${votes},
alarms AS (
    SELECT tree_no, binary_label = 1 AS attack,
           round(avg(vote) OVER (PARTITION BY id ORDER BY tree_no), 9) > 0.5 AS alarm
    FROM votes JOIN scorable USING (id)
)
SELECT (row_number() OVER (ORDER BY tree_no))::INT AS trees_used,
       count(*) FILTER (attack AND alarm) AS true_positives,
       count(*) FILTER (NOT attack AND alarm) AS false_positives,
       count(*) FILTER (attack AND NOT alarm) AS false_negatives,
       count(*) FILTER (NOT attack AND NOT alarm) AS true_negatives,
       avg((attack = alarm)::INT) AS accuracy
FROM (SELECT DISTINCT tree_no FROM forest_nodes) LEFT JOIN alarms USING (tree_no) GROUP BY tree_no
