WITH c AS (
  SELECT 'users_have_vehicle' AS check_name, COUNT(*) AS checked,
         COUNT(*) FILTER (WHERE v.owner_id IS NULL) AS failed
  FROM owners o LEFT JOIN (SELECT DISTINCT owner_id FROM owner_vehicles) v ON v.owner_id = o.owner_id
)
SELECT * FROM {{check_result_columns}} r
