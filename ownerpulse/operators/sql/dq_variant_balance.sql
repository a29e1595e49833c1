WITH a AS (
  SELECT DISTINCT owner_id, variant FROM variant_assignments WHERE experiment_id = 'exp_owner_journey_2025'
), n AS (
  SELECT COUNT(*) AS n,
         COUNT(*) FILTER (WHERE variant = 'control') AS nc,
         COUNT(*) FILTER (WHERE variant = 'treatment') AS nt,
         COUNT(*) FILTER (WHERE variant = 'holdout') AS nh
  FROM a
), c AS (
  SELECT 'experiment_variant_balance' AS check_name, n AS checked,
         CASE WHEN 100 * nc < 36 * n OR 100 * nt < 36 * n OR 100 * nh < 8 * n OR n = 0 THEN 1 ELSE 0 END AS failed
  FROM n
)
SELECT * FROM {{check_result_columns}} r
