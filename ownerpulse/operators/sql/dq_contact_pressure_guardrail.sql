WITH t AS (SELECT DISTINCT touch_id, owner_id, is_high_pressure_contact FROM touches),
o AS (
  SELECT owner_id, COUNT(*) FILTER (WHERE is_high_pressure_contact = 1) AS hp FROM t GROUP BY owner_id
), c AS (
  SELECT 'high_pressure_contact_guardrail' AS check_name, COUNT(*) AS checked,
         COUNT(*) FILTER (WHERE hp >= 3) AS failed
  FROM o
)
SELECT check_name,
       CASE WHEN checked = 0 OR 100 * failed <= 8 * checked THEN 'pass' ELSE 'warn' END AS check_status,
       CAST(checked AS BIGINT) AS checked_rows, CAST(failed AS BIGINT) AS failed_rows,
       CASE WHEN checked = 0 THEN 0.0 ELSE ((2 * failed * 1000000 + checked) // (2 * checked)) / 1000000.0 END AS fail_rate
FROM c
