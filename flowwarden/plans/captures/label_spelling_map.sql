WITH ${records}
SELECT raw_label, label, count(*) AS records, count(DISTINCT file_id) AS files,
       count(*) OVER (PARTITION BY label) AS spellings
FROM records WHERE raw_label <> '' GROUP BY raw_label, label
