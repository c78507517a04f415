WITH ports AS (
    SELECT label, destination_port, count(*) AS flows
    FROM flow_store WHERE destination_port IS NOT NULL GROUP BY ALL
)
SELECT label AS attack_type,
       (row_number() OVER (PARTITION BY label ORDER BY flows DESC, destination_port))::INT AS place,
       destination_port, flows,
       100 * flows / sum(flows) OVER (PARTITION BY label) AS percent_of_attack,
       coalesce(max(flows) FILTER (label = 'BENIGN') OVER (PARTITION BY destination_port), 0)
           AS benign_flows
FROM ports QUALIFY label <> 'BENIGN' AND place <= 10
