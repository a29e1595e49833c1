WITH t AS (SELECT DISTINCT touch_id FROM touches),
c AS (
  SELECT 'orders_have_valid_touchpoint' AS check_name, COUNT(*) AS checked,
         COUNT(*) FILTER (WHERE t.touch_id IS NULL) AS failed
  FROM purchases p LEFT JOIN t ON t.touch_id = p.attributed_touch_id
)
SELECT * FROM {{check_result_columns}} r
