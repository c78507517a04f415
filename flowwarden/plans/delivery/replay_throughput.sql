WITH ${messages},
windows AS (
    SELECT floor(sent)::BIGINT // 5 * 5 AS window_start_s, count(*) AS messages,
           count(*) / 5 AS messages_per_second, max(row_index) AS last_row_index
    FROM messages WHERE sent IS NOT NULL GROUP BY 1
)
SELECT *, (sum(messages) OVER (ORDER BY window_start_s))::BIGINT AS sent_so_far,
       sent_so_far / (window_start_s + 5 - min(window_start_s) OVER ()) AS average_rate
FROM windows
