WITH g AS (
  SELECT variant, COUNT(*) AS n, SUM(reached) AS r, SUM(intent_14d) AS i, SUM(paid_order_30d) AS p,
         SUM(revenue_30d) AS rev, SUM(auto_renew_enabled) AS a, SUM(push_unsubscribed) AS u
  FROM {{experiment_user_metrics}} m GROUP BY variant
)
SELECT variant, CAST(n AS BIGINT) AS assigned_users,
  CAST(r AS BIGINT) AS reached_users, ((2 * r * 10000 + n) // (2 * n)) / 10000.0 AS reach_rate,
  CAST(i AS BIGINT) AS intent_14d_users, ((2 * i * 10000 + n) // (2 * n)) / 10000.0 AS intent_14d_rate,
  CAST(p AS BIGINT) AS paid_order_30d_users, ((2 * p * 10000 + n) // (2 * n)) / 10000.0 AS paid_order_30d_rate,
  CAST(rev AS DECIMAL(20, 2)) AS revenue_30d,
  sign(rev) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) + n) // (2 * n)) / 100.0 AS revenue_per_assigned_user,
  CAST(a AS BIGINT) AS auto_renew_users, ((2 * a * 10000 + n) // (2 * n)) / 10000.0 AS auto_renew_rate,
  CAST(u AS BIGINT) AS push_unsubscribed_users, ((2 * u * 10000 + n) // (2 * n)) / 10000.0 AS push_unsubscribe_rate
FROM g
