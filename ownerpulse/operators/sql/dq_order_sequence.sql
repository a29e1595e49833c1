WITH t AS (SELECT touch_id, MIN(CAST(touch_ts AS DATE)) AS td FROM touches GROUP BY touch_id),
c AS (
  SELECT 'order_time_after_touchpoint' AS check_name, COUNT(*) AS checked,
         COUNT(*) FILTER (WHERE t.touch_id IS NOT NULL AND CAST(p.purchase_ts AS DATE) < t.td) AS failed
  FROM purchases p LEFT JOIN t ON t.touch_id = p.attributed_touch_id
)
SELECT * FROM {{check_result_columns}} r
