WITH t AS (SELECT DISTINCT touch_id, owner_id, channel, touch_status, touch_cost FROM touches),
c AS (SELECT DISTINCT touch_id FROM app_events WHERE event_name = 'content_click' AND touch_id IS NOT NULL),
i AS (SELECT DISTINCT touch_id FROM app_events WHERE event_name = 'purchase_intent' AND touch_id IS NOT NULL),
pp AS (
  SELECT attributed_touch_id AS touch_id, SUM(gross_revenue) AS rev
  FROM purchases WHERE purchase_status = 'paid' AND attributed_touch_id IS NOT NULL GROUP BY 1
), j AS (
  SELECT t.*, c.touch_id IS NOT NULL AS clicked, i.touch_id IS NOT NULL AS intended,
         pp.touch_id IS NOT NULL AS paid, pp.rev
  FROM t LEFT JOIN c ON c.touch_id = t.touch_id LEFT JOIN i ON i.touch_id = t.touch_id
  LEFT JOIN pp ON pp.touch_id = t.touch_id
), g AS (
  SELECT channel, COUNT(*) AS touchpoints, COUNT(DISTINCT owner_id) AS touched,
         COUNT(DISTINCT CASE WHEN touch_status = 'delivered' THEN owner_id END) AS delivered,
         COUNT(DISTINCT CASE WHEN clicked THEN owner_id END) AS clicked,
         COUNT(DISTINCT CASE WHEN intended THEN owner_id END) AS intended,
         COUNT(DISTINCT CASE WHEN paid THEN owner_id END) AS paid,
         COALESCE(SUM(touch_cost), 0) AS cost, COALESCE(SUM(rev), 0) AS rev
  FROM j GROUP BY channel
), c2 AS (
  SELECT *, CAST(cost * 100 AS HUGEINT) AS cc, CAST((rev - cost) * 100 AS HUGEINT) AS nc FROM g
)
SELECT channel, CAST(touchpoints AS BIGINT) AS touchpoints, CAST(touched AS BIGINT) AS touched_users,
  CAST(delivered AS BIGINT) AS delivered_users, CAST(clicked AS BIGINT) AS clicked_users,
  CAST(intended AS BIGINT) AS intent_users, CAST(paid AS BIGINT) AS paid_buyers,
  CASE WHEN touched = 0 THEN NULL ELSE ((2 * delivered * 10000 + touched) // (2 * touched)) / 10000.0 END AS delivery_rate,
  CASE WHEN delivered = 0 THEN NULL ELSE ((2 * clicked * 10000 + delivered) // (2 * delivered)) / 10000.0 END AS click_rate,
  CASE WHEN delivered = 0 THEN NULL ELSE ((2 * intended * 10000 + delivered) // (2 * delivered)) / 10000.0 END AS intent_rate,
  CASE WHEN delivered = 0 THEN NULL ELSE ((2 * paid * 10000 + delivered) // (2 * delivered)) / 10000.0 END AS paid_conversion_rate,
  CAST(cost AS DECIMAL(20, 2)) AS touchpoint_cost, CAST(rev AS DECIMAL(20, 2)) AS gross_revenue,
  CASE WHEN cc = 0 THEN NULL
       ELSE sign(nc) * sign(cc) * ((2 * abs(nc) * 100 + abs(cc)) // (2 * abs(cc))) / 100.0 END AS roi
FROM c2
