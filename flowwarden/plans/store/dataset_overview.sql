SELECT count(*) AS total_flows,
       (SELECT count(*) - 4 FROM (DESCRIBE flow_store))::INT AS feature_count,
       count(*) FILTER (label = 'BENIGN') AS benign_count,
       count(*) FILTER (label <> 'BENIGN') AS attack_count,
       100 * benign_count / nullif(total_flows, 0) AS benign_percent,
       100 * attack_count / nullif(total_flows, 0) AS attack_percent
FROM flow_store
