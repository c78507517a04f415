WITH batches AS (
    SELECT processing_ts, count(*) AS stored_rows,
           count(*) FILTER (coalesce(${features}) IS NULL AND coalesce(label, source_file) IS NULL)
               AS empty_rows
    FROM flow_store GROUP BY processing_ts
)
SELECT *, (sum(stored_rows) OVER by_time)::BIGINT AS stored_so_far,
       (epoch_us(processing_ts) - lag(epoch_us(processing_ts)) OVER by_time) / 1e6 AS gap_seconds,
       stored_rows / gap_seconds AS rows_per_second
FROM batches WINDOW by_time AS (ORDER BY processing_ts)
