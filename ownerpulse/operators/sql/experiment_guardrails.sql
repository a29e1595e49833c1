WITH a AS (
  SELECT DISTINCT owner_id, variant FROM variant_assignments WHERE experiment_id = 'exp_owner_journey_2025'
), t AS (SELECT DISTINCT touch_id, owner_id, is_high_pressure_contact FROM touches),
po AS (
  SELECT owner_id, COUNT(*) AS n, SUM(CASE WHEN is_high_pressure_contact = 1 THEN 1 ELSE 0 END) AS hp
  FROM t GROUP BY owner_id
), u AS (SELECT DISTINCT owner_id FROM app_events WHERE event_name = 'push_unsubscribe'),
g AS (
  SELECT a.variant, COUNT(*) AS n, COALESCE(SUM(po.n), 0) AS tt, COUNT(u.owner_id) AS un,
         SUM(CASE WHEN po.hp >= 2 THEN 1 ELSE 0 END) AS h2, SUM(CASE WHEN po.hp >= 3 THEN 1 ELSE 0 END) AS h3
  FROM a LEFT JOIN po ON po.owner_id = a.owner_id LEFT JOIN u ON u.owner_id = a.owner_id
  GROUP BY a.variant
)
SELECT variant, CAST(n AS BIGINT) AS assigned_users,
  ((2 * tt * 10000 + n) // (2 * n)) / 10000.0 AS touches_per_user,
  ((2 * un * 10000 + n) // (2 * n)) / 10000.0 AS push_unsubscribe_rate,
  ((2 * h2 * 10000 + n) // (2 * n)) / 10000.0 AS high_pressure_share,
  ((2 * h3 * 10000 + n) // (2 * n)) / 10000.0 AS guardrail_3plus_share
FROM g
