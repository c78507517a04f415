${fields},
texts AS (
    SELECT partition_no, offset_no, broker_ts, decode(payload) AS payload_text,
           coalesce(CASE WHEN json_valid(payload_text) THEN json_type(payload_text) = 'OBJECT' END,
                    false) AS readable
    FROM flow_messages WHERE topic = 'network-flows'
),
members AS (
    SELECT partition_no, offset_no, e.key AS json_key, e.type AS json_kind,
           CASE WHEN e.type <> 'NULL' THEN e.value ->> '$' END AS content
    FROM texts, json_each(CASE WHEN readable THEN payload_text ELSE '{}' END) AS e
    QUALIFY row_number() OVER (PARTITION BY partition_no, offset_no, e.key ORDER BY e.id DESC) = 1
),
declared_members AS (
    SELECT *,
           json_kind = 'NULL' OR CASE sql_type
               WHEN 'bigint' THEN json_kind IN ('BIGINT', 'UBIGINT')
                                  AND TRY_CAST(content AS BIGINT) IS NOT NULL
               WHEN 'double' THEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                  OR content IN ('NaN', 'Infinity', '-Infinity')
               ELSE true END AS well_typed
    FROM members JOIN fields ON json_key = source_name
),
messages AS (
    SELECT texts.*, content,
           content['label'] AS label,
           content['source_file'] AS source_file,
           content['destination_port']::BIGINT AS destination_port,
           content['dataset_row_index']::BIGINT AS row_index,
           content['ingest_ts']::DOUBLE AS ingest_ts,
           CASE WHEN ingest_ts >= 0 AND ingest_ts < 1e10 THEN ingest_ts END AS sent
    FROM texts LEFT JOIN (
        SELECT partition_no, offset_no, map_from_entries(list((feature, content))) AS content
        FROM declared_members WHERE well_typed GROUP BY ALL
    ) USING (partition_no, offset_no)
)
