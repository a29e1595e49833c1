WITH c AS (
  SELECT 'fk:app_events.owner_id' AS check_name, COUNT(*) AS checked,
         COUNT(*) FILTER (WHERE x.owner_id NOT IN (SELECT owner_id FROM owners WHERE owner_id IS NOT NULL)) AS failed
  FROM app_events x WHERE x.owner_id IS NOT NULL
  UNION ALL
  SELECT 'fk:touches.owner_id' AS check_name, COUNT(*) AS checked,
         COUNT(*) FILTER (WHERE x.owner_id NOT IN (SELECT owner_id FROM owners WHERE owner_id IS NOT NULL)) AS failed
  FROM touches x WHERE x.owner_id IS NOT NULL
  UNION ALL
  SELECT 'fk:purchases.owner_id' AS check_name, COUNT(*) AS checked,
         COUNT(*) FILTER (WHERE x.owner_id NOT IN (SELECT owner_id FROM owners WHERE owner_id IS NOT NULL)) AS failed
  FROM purchases x WHERE x.owner_id IS NOT NULL
  UNION ALL
  SELECT 'fk:purchases.attributed_touch_id' AS check_name, COUNT(*) AS checked,
         COUNT(*) FILTER (WHERE x.attributed_touch_id NOT IN (SELECT touch_id FROM touches WHERE touch_id IS NOT NULL)) AS failed
  FROM purchases x WHERE x.attributed_touch_id IS NOT NULL
)
SELECT * FROM {{check_result_columns}} r
