WITH m AS (
SELECT * FROM (WITH ev AS (
  SELECT DISTINCT e.owner_id, e.event_name,
         date_diff('day', o.register_date, CAST(e.event_ts AS DATE)) AS off
  FROM app_events e JOIN owners o ON o.owner_id = e.owner_id
), evf AS (
  SELECT owner_id,
         MAX(CASE WHEN event_name = 'app_login' AND off BETWEEN 0 AND 7 THEN 1 ELSE 0 END) AS d7_login,
         MAX(CASE WHEN event_name = 'feature_use' AND off BETWEEN 0 AND 30 THEN 1 ELSE 0 END) AS d30_core_feature,
         MAX(CASE WHEN event_name = 'purchase_intent' THEN 1 ELSE 0 END) AS purchase_intent
  FROM ev GROUP BY owner_id
), t AS (SELECT DISTINCT owner_id FROM touches WHERE touch_status = 'delivered'),
p AS (
  SELECT owner_id, MAX(CASE WHEN purchase_status = 'paid' THEN 1 ELSE 0 END) AS paid_order
  FROM purchases GROUP BY owner_id
), s AS (
  SELECT DISTINCT owner_id FROM service_terms
  WHERE term_status = 'active' AND renewal_window IN ('due_soon', 'renewal_due')
)
SELECT o.owner_id,
       CAST(COALESCE(evf.d7_login, 0) AS INTEGER) AS d7_login,
       CAST(COALESCE(evf.d30_core_feature, 0) AS INTEGER) AS d30_core_feature,
       CAST(CASE WHEN t.owner_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS reached_by_campaign,
       CAST(COALESCE(evf.purchase_intent, 0) AS INTEGER) AS purchase_intent,
       CAST(CASE WHEN p.owner_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS placed_order,
       CAST(COALESCE(p.paid_order, 0) AS INTEGER) AS paid_order,
       CAST(CASE WHEN s.owner_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS renewal_base
FROM owners o
LEFT JOIN evf ON evf.owner_id = o.owner_id
LEFT JOIN t ON t.owner_id = o.owner_id
LEFT JOIN p ON p.owner_id = o.owner_id
LEFT JOIN s ON s.owner_id = o.owner_id)
), c AS (
  SELECT COUNT(*) AS s0,
    SUM(d7_login) AS s1,
    SUM(d7_login * d30_core_feature) AS s2,
    SUM(d7_login * d30_core_feature * reached_by_campaign) AS s3,
    SUM(d7_login * d30_core_feature * reached_by_campaign * purchase_intent) AS s4,
    SUM(d7_login * d30_core_feature * reached_by_campaign * purchase_intent * placed_order) AS s5,
    SUM(d7_login * d30_core_feature * reached_by_campaign * purchase_intent * placed_order * paid_order) AS s6,
    SUM(d7_login * d30_core_feature * reached_by_campaign * purchase_intent * placed_order * paid_order * renewal_base) AS s7
  FROM m
), st AS (
  SELECT '01_registered_users' AS stage, s0 AS users, NULL AS prev, s0 AS reg FROM c
  UNION ALL SELECT '02_d7_login', s1, s0, s0 FROM c
  UNION ALL SELECT '03_d30_core_feature', s2, s1, s0 FROM c
  UNION ALL SELECT '04_campaign_reached', s3, s2, s0 FROM c
  UNION ALL SELECT '05_purchase_intent', s4, s3, s0 FROM c
  UNION ALL SELECT '06_order_created', s5, s4, s0 FROM c
  UNION ALL SELECT '07_paid_order', s6, s5, s0 FROM c
  UNION ALL SELECT '08_paid_with_active_subscription', s7, s6, s0 FROM c
)
SELECT stage, CAST(COALESCE(users, 0) AS BIGINT) AS users,
  CASE WHEN reg = 0 THEN NULL ELSE ((2 * COALESCE(users, 0) * 10000 + reg) // (2 * reg)) / 10000.0 END AS rate_of_registered,
  CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE ((2 * COALESCE(users, 0) * 10000 + prev) // (2 * prev)) / 10000.0 END AS step_conversion_rate
FROM st
