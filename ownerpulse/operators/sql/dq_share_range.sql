WITH a AS (
  SELECT DISTINCT owner_id, variant FROM variant_assignments WHERE experiment_id = 'exp_owner_journey_2025'
), n AS (
  SELECT COUNT(*) AS n,
         COUNT(*) FILTER (WHERE variant = 'control') AS nc,
         COUNT(*) FILTER (WHERE variant = 'treatment') AS nt,
         COUNT(*) FILTER (WHERE variant = 'holdout') AS nh
  FROM a
), s AS (
  SELECT 'variant_share:control' AS check_name, nc AS k, n, 36 AS lo, 50 AS hi FROM n
  UNION ALL SELECT 'variant_share:treatment', nt, n, 36, 50 FROM n
  UNION ALL SELECT 'variant_share:holdout', nh, n, 8, 20 FROM n
), f AS (
  SELECT check_name,
         CASE WHEN n = 0 THEN (CASE WHEN lo > 0 THEN 1 ELSE 0 END)
              WHEN 100 * k < lo * n OR 100 * k > hi * n THEN 1 ELSE 0 END AS failed
  FROM s
)
SELECT check_name, CASE WHEN failed = 0 THEN 'pass' ELSE 'warn' END AS check_status,
       CAST(1 AS BIGINT) AS checked_rows, CAST(failed AS BIGINT) AS failed_rows, CAST(failed AS DOUBLE) AS fail_rate
FROM f
