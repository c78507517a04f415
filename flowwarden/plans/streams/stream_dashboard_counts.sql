WITH ${messages}
SELECT label,
       CASE WHEN label IS NULL THEN 'Unlabelled' WHEN label = 'BENIGN' THEN 'Benign'
            ELSE 'Attack' END AS traffic_type,
       count(*) AS flows, 100 * count(*) / sum(count(*)) OVER () AS percent_of_all,
       max(broker_ts) AS last_seen
FROM messages GROUP BY label
