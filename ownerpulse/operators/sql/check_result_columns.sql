SELECT check_name,
       CASE WHEN checked = 0 OR 1000 * failed <= checked THEN 'pass' ELSE 'warn' END AS check_status,
       CAST(checked AS BIGINT) AS checked_rows, CAST(failed AS BIGINT) AS failed_rows,
       CASE WHEN checked = 0 THEN 0.0 ELSE ((2 * failed * 1000000 + checked) // (2 * checked)) / 1000000.0 END AS fail_rate
FROM c
