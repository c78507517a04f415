WITH ${messages}
SELECT source_file, count(*) FILTER (expected) AS expected_rows,
       count(*) FILTER (NOT expected) AS arrived_rows,
       arrived_rows - expected_rows AS difference, difference = 0 AS file_passed,
       (SELECT count(*) FROM texts) = (SELECT count(*) FROM unified_flows) AS gate_passed
FROM (SELECT source_file, true AS expected FROM unified_flows
      UNION ALL SELECT source_file, false FROM messages)
GROUP BY source_file
