WITH a AS (
  SELECT DISTINCT owner_id, variant, assigned_at FROM variant_assignments
  WHERE experiment_id = 'exp_owner_journey_2025'
), r AS (SELECT DISTINCT owner_id FROM touches WHERE touch_status = 'delivered'),
it AS (
  SELECT DISTINCT e.owner_id FROM app_events e JOIN a ON a.owner_id = e.owner_id
  WHERE e.event_name = 'purchase_intent' AND date_diff('day', a.assigned_at, CAST(e.event_ts AS DATE)) BETWEEN 0 AND 14
), pd AS (
  SELECT p.owner_id, SUM(p.gross_revenue) AS rev FROM purchases p JOIN a ON a.owner_id = p.owner_id
  WHERE p.purchase_status = 'paid' AND date_diff('day', a.assigned_at, CAST(p.purchase_ts AS DATE)) BETWEEN 0 AND 30
  GROUP BY 1
), ar AS (
  SELECT DISTINCT owner_id FROM service_terms
  WHERE renewal_window IN ('renewal_due', 'new_purchase') AND auto_renew_flag = 1
), u AS (SELECT DISTINCT owner_id FROM app_events WHERE event_name = 'push_unsubscribe')
SELECT a.owner_id, a.variant,
  CAST(r.owner_id IS NOT NULL AS INTEGER) AS reached,
  CAST(it.owner_id IS NOT NULL AS INTEGER) AS intent_14d,
  CAST(pd.owner_id IS NOT NULL AS INTEGER) AS paid_order_30d,
  CAST(COALESCE(pd.rev, 0) AS DECIMAL(20, 2)) AS revenue_30d,
  CAST(ar.owner_id IS NOT NULL AS INTEGER) AS auto_renew_enabled,
  CAST(u.owner_id IS NOT NULL AS INTEGER) AS push_unsubscribed
FROM a LEFT JOIN r ON r.owner_id = a.owner_id LEFT JOIN it ON it.owner_id = a.owner_id
LEFT JOIN pd ON pd.owner_id = a.owner_id LEFT JOIN ar ON ar.owner_id = a.owner_id
LEFT JOIN u ON u.owner_id = a.owner_id
