WITH RECURSIVE ${fields}, ${examples},
scorable AS (SELECT record_id AS id, features FROM examples WHERE complete),
${votes}
SELECT record_id, binary_label, avg(vote) AS attack_probability,
       (round(avg(vote), 9) > 0.5)::DOUBLE AS prediction
FROM examples LEFT JOIN votes ON id = record_id GROUP BY record_id, binary_label
