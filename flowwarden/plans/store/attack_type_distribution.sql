WITH types AS (
    SELECT label AS attack_type, count(*) AS flows, sum(count(*)) OVER () AS attacks
    FROM flow_store WHERE label <> 'BENIGN' GROUP BY label
)
SELECT attack_type, flows,
       -- Halves go up, except for those that would land on an odd hundredth.
       ((20000 * flows + attacks) // (2 * attacks)
        - (20000 * flows % (4 * attacks) = attacks)::INT) / 100 AS percentage,
       (row_number() OVER (ORDER BY flows DESC, attack_type))::INT AS place
FROM types
