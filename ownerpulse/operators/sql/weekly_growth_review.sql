WITH sent AS (
    SELECT DISTINCT touch_id, owner_id, touch_ts, touch_status, is_high_pressure_contact FROM touches
), pressed AS (
    SELECT touch_ts, ROW_NUMBER() OVER (PARTITION BY owner_id ORDER BY touch_ts, touch_id) AS n FROM sent WHERE is_high_pressure_contact = 1
), counted AS (
    SELECT DATE_TRUNC('week', register_date)::DATE AS week_start, 'new_owners' AS what, COUNT(*) AS n FROM owners GROUP BY ALL
    UNION ALL
    SELECT DATE_TRUNC('week', event_ts)::DATE, 'active_owners', COUNT(DISTINCT owner_id) FROM app_events
    WHERE event_name IN ('app_login', 'feature_use', 'content_click', 'purchase_intent', 'order_create') GROUP BY ALL
    UNION ALL
    SELECT DATE_TRUNC('week', touch_ts)::DATE, 'delivered_touches', COUNT(*) FROM sent WHERE touch_status = 'delivered' GROUP BY ALL
    UNION ALL
    SELECT DATE_TRUNC('week', purchase_ts)::DATE, 'paid_orders', COUNT(*) FROM purchases WHERE purchase_status = 'paid' GROUP BY ALL
    UNION ALL
    SELECT DATE_TRUNC('week', purchase_ts)::DATE, 'negative_orders', COUNT(*) FROM purchases WHERE gross_revenue < 0 OR unit_cost < 0 GROUP BY ALL
    UNION ALL
    SELECT DATE_TRUNC('week', created_at)::DATE, 'leads', COUNT(*) FROM dealer_leads GROUP BY ALL
    UNION ALL
    SELECT DATE_TRUNC('week', touch_ts)::DATE, 'newly_over_contacted', COUNT(*) FROM pressed WHERE n = 3 GROUP BY ALL
    UNION ALL
    SELECT DATE_TRUNC('week', event_ts)::DATE, 'events_before_registration', COUNT(DISTINCT event_id)
    FROM app_events JOIN owners USING (owner_id) WHERE event_ts::DATE < register_date GROUP BY ALL
), weeks AS (
    SELECT week_start,
           COALESCE(SUM(n) FILTER (what = 'new_owners'), 0) AS new_owners,
           COALESCE(SUM(n) FILTER (what = 'active_owners'), 0) AS active_owners,
           COALESCE(SUM(n) FILTER (what = 'delivered_touches'), 0) AS delivered_touches,
           COALESCE(SUM(n) FILTER (what = 'paid_orders'), 0) AS paid_orders,
           COALESCE(SUM(n) FILTER (what = 'leads'), 0) AS leads,
           COALESCE(SUM(n) FILTER (what = 'newly_over_contacted'), 0) AS newly_over_contacted,
           COALESCE(SUM(n) FILTER (what = 'events_before_registration'), 0) AS events_before_registration,
           COALESCE(SUM(n) FILTER (what = 'negative_orders'), 0) AS negative_orders
    FROM counted WHERE n > 0 GROUP BY week_start
)
SELECT week_start, new_owners, active_owners, delivered_touches, paid_orders, COALESCE(revenue, 0) AS paid_revenue, leads,
       ROUND((quick::DECIMAL(18, 0) / NULLIF(leads, 0))::DECIMAL(20, 12), 4)::DOUBLE AS lead_sla_rate,
       newly_over_contacted, events_before_registration, negative_orders
FROM weeks
LEFT JOIN (SELECT DATE_TRUNC('week', purchase_ts)::DATE AS week_start, SUM(gross_revenue) AS revenue
           FROM purchases WHERE purchase_status = 'paid' GROUP BY ALL) USING (week_start)
LEFT JOIN (SELECT DATE_TRUNC('week', created_at)::DATE AS week_start, COUNT(*) FILTER (sla_hours <= 24) AS quick
           FROM dealer_leads GROUP BY ALL) USING (week_start)
