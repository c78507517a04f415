WITH ${messages},
memberships AS (
    SELECT label, floor(sent)::BIGINT // 10 * 10 - unnest(range(0, 60, 10)) AS window_start_s
    FROM messages WHERE sent IS NOT NULL
)
SELECT window_start_s, label AS attack_type, count(*) AS flows,
       (sum(count(*)) OVER (PARTITION BY window_start_s))::BIGINT AS window_flows,
       flows / window_flows AS share
FROM memberships GROUP BY window_start_s, label QUALIFY label <> 'BENIGN'
