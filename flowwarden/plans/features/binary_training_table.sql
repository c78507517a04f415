SELECT record_id, ${features},
       (CASE WHEN label = 'BENIGN' THEN 0 ELSE 1 END)::DOUBLE AS binary_label
FROM flow_store
