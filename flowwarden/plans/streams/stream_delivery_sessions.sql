WITH gaps AS (
    SELECT *, epoch_us(broker_ts) - lag(epoch_us(broker_ts)) OVER by_time AS gap
    FROM flow_messages WINDOW by_time AS (PARTITION BY topic, partition_no ORDER BY broker_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 15000000) OVER by_time AS session_no
    FROM gaps WINDOW by_time AS (PARTITION BY topic, partition_no ORDER BY broker_ts)
)
SELECT topic, partition_no, min(broker_ts) AS session_start, max(broker_ts) AS session_end,
       count(*) AS messages, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset
FROM numbered GROUP BY topic, partition_no, session_no
