SELECT (CASE WHEN label = 'BENIGN' THEN 0 ELSE 1 END)::DOUBLE AS binary_label, count(*) AS flows,
       count(*) FILTER (label IS NULL) AS null_label_flows,
       count(*) / sum(count(*)) OVER () AS share
FROM flow_store GROUP BY 1
