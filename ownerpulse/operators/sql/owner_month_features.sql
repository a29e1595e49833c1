WITH d AS (
  SELECT CAST(UNNEST(GENERATE_SERIES(DATE '2025-04-01', DATE '2026-04-01', INTERVAL 1 MONTH)) AS DATE) AS d
), e AS (
  SELECT DISTINCT event_id, owner_id, event_name, CAST(event_ts AS DATE) AS t, ingested_at FROM app_events
), ev AS (
  SELECT d, owner_id, COUNT(*) FILTER (event_name = 'app_login' AND t >= d - 30) AS logins,
         COUNT(*) FILTER (event_name = 'feature_use' AND t >= d - 30) AS uses,
         COUNT(*) FILTER (event_name = 'purchase_intent' AND t >= d - 30) AS intents,
         MAX(t) FILTER (event_name IN ('app_login', 'feature_use', 'content_click', 'purchase_intent', 'order_create')) AS active
  FROM d JOIN e ON t < d AND ingested_at < d GROUP BY ALL
), tt AS (
  SELECT DISTINCT touch_id, owner_id, touch_status, is_high_pressure_contact, CAST(touch_ts AS DATE) AS t FROM touches
), tc AS (
  SELECT d, owner_id, COUNT(*) FILTER (touch_status = 'delivered') AS delivered, COUNT(*) FILTER (is_high_pressure_contact = 1) AS pressed
  FROM d JOIN tt ON t BETWEEN d - 30 AND d - 1 GROUP BY ALL
), p AS (
  SELECT DISTINCT purchase_id, owner_id, purchase_status, CAST(purchase_ts AS DATE) AS t FROM purchases
), pu AS (
  SELECT d, owner_id, COUNT(*) FILTER (t < d) AS earlier, COUNT(*) FILTER (purchase_status = 'paid' AND t BETWEEN d AND d + 30) AS buys
  FROM d CROSS JOIN p GROUP BY ALL
), s AS (
  SELECT DISTINCT owner_id, month, lifecycle_stage FROM owner_stage_snapshots
)
SELECT d.d AS snapshot_date, o.owner_id, s.lifecycle_stage, CAST(d.d - o.register_date AS INTEGER) AS days_registered,
       COALESCE(logins, 0) AS logins, COALESCE(uses, 0) AS feature_uses, COALESCE(intents, 0) AS intents,
       CAST(d.d - active AS INTEGER) AS days_since_active, COALESCE(delivered, 0) AS delivered_touches,
       COALESCE(pressed, 0) AS high_pressure_contacts, COALESCE(earlier, 0) AS earlier_orders,
       CASE WHEN buys > 0 THEN 1 ELSE 0 END AS paid_next_30d
FROM d JOIN owners o ON o.register_date < d.d
LEFT JOIN ev ON ev.d = d.d AND ev.owner_id = o.owner_id
LEFT JOIN tc ON tc.d = d.d AND tc.owner_id = o.owner_id
LEFT JOIN pu ON pu.d = d.d AND pu.owner_id = o.owner_id
LEFT JOIN s ON s.owner_id = o.owner_id AND s.month = d.d - INTERVAL 1 MONTH
