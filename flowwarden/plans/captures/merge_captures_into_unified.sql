WITH ${records},
loaded AS (
    SELECT source_file, label, CASE WHEN isfinite(number) THEN number ELSE 0 END AS flow_bytes_s
    FROM cells WHERE raw_label <> '' AND column_name = 'Flow Bytes/s'
),
merged AS (
    SELECT *, CASE WHEN source_file IN (SELECT source_file FROM unified_flows)
                   THEN 'replaced' ELSE 'added' END AS origin
    FROM loaded
    UNION ALL
    SELECT source_file, label, flow_bytes_s, 'kept'
    FROM unified_flows ANTI JOIN loaded USING (source_file)
)
SELECT source_file, label, origin, count(*) AS flows,
       count(*) FILTER (flow_bytes_s = 0) AS zero_rate_flows
FROM merged GROUP BY ALL
