WITH v AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY owner_id ORDER BY vehicle_id) AS rn FROM owner_vehicles) x
  WHERE rn = 1
)
SELECT o.*, f.app_sessions_30d, f.churn_risk_score, f.service_due_days, v.energy_type, v.has_advanced_driver_assist,
       COALESCE(v.energy_type IN ('EV', 'PHEV'), FALSE) AS is_ev
FROM owners o JOIN owner_features f ON f.owner_id = o.owner_id LEFT JOIN v ON v.owner_id = o.owner_id
