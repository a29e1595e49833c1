WITH o AS (
  SELECT owner_id, city_tier, REPLACE(UPPER(REGEXP_REPLACE(city_tier, '\s', '', 'g')), 'TIER', 'T') AS tier FROM owners
), t AS (
  SELECT touch_id, MIN(CAST(touch_ts AS DATE)) AS d FROM touches GROUP BY 1
), found AS (
  SELECT 'owners' AS table_name, owner_id AS row_id, 'city_tier' AS issue, 'repaired' AS action,
         CASE WHEN tier IN ('T1', 'T2', 'T3', 'T4') THEN tier END AS clean_value
  FROM o WHERE city_tier NOT IN ('T1', 'T2', 'T3', 'T4')
  UNION ALL SELECT 'app_events', event_id, 'repeated', 'dropped', NULL FROM app_events GROUP BY event_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'touches', touch_id, 'repeated', 'dropped', NULL FROM touches GROUP BY touch_id HAVING COUNT(*) > 1
  UNION ALL SELECT DISTINCT 'app_events', event_id, 'before_registration', 'quarantined', NULL
  FROM app_events JOIN owners USING (owner_id) WHERE CAST(event_ts AS DATE) < register_date
  UNION ALL SELECT 'purchases', purchase_id, 'missing_touch', 'quarantined', NULL
  FROM purchases WHERE attributed_touch_id IS NOT NULL AND attributed_touch_id NOT IN (SELECT touch_id FROM t WHERE touch_id IS NOT NULL)
  UNION ALL SELECT 'purchases', purchase_id, 'before_touch', 'quarantined', NULL
  FROM purchases JOIN t ON touch_id = attributed_touch_id WHERE CAST(purchase_ts AS DATE) < d
  UNION ALL SELECT 'purchases', purchase_id, 'negative_money', 'quarantined', NULL FROM purchases WHERE gross_revenue < 0 OR unit_cost < 0
  UNION ALL SELECT 'service_terms', term_id, 'ends_before_start', 'quarantined', NULL FROM service_terms WHERE expiry_date < start_date
)
SELECT * FROM found
