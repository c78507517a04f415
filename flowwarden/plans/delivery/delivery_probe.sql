WITH ${messages}
SELECT partition_no, offset_no, label, destination_port, ingest_ts,
       count(*) OVER (PARTITION BY partition_no) AS partition_messages,
       count(*) OVER () AS topic_messages
FROM messages QUALIFY row_number() OVER (PARTITION BY partition_no ORDER BY offset_no) <= 3
