WITH ${records}
SELECT (row_number() OVER (ORDER BY count(*) DESC, label))::INT AS place, label, count(*) AS flows
FROM records WHERE raw_label <> '' GROUP BY label QUALIFY place <= 30
