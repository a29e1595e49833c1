WITH i AS (SELECT * FROM {{impute_features}} x)
  SELECT owner_id, 'has_advanced_driver_assist' AS feature, has_advanced_driver_assist AS value FROM i
UNION ALL
  SELECT owner_id, 'trips_30d' AS feature, trips_30d AS value FROM i
UNION ALL
  SELECT owner_id, 'app_sessions_30d' AS feature, app_sessions_30d AS value FROM i
UNION ALL
  SELECT owner_id, 'remote_commands_30d' AS feature, remote_commands_30d AS value FROM i
UNION ALL
  SELECT owner_id, 'driving_score' AS feature, driving_score AS value FROM i
UNION ALL
  SELECT owner_id, 'energy_efficiency_score' AS feature, energy_efficiency_score AS value FROM i
UNION ALL
  SELECT owner_id, 'service_due_days' AS feature, service_due_days AS value FROM i
UNION ALL
  SELECT owner_id, 'warranty_remaining_months' AS feature, warranty_remaining_months AS value FROM i
UNION ALL
  SELECT owner_id, 'renewal_due_days' AS feature, renewal_due_days AS value FROM i
UNION ALL
  SELECT owner_id, 'product_affinity_score' AS feature, product_affinity_score AS value FROM i
UNION ALL
  SELECT owner_id, 'churn_risk_score' AS feature, churn_risk_score AS value FROM i
UNION ALL
  SELECT owner_id, 'touchpoints_14d' AS feature, touchpoints_14d AS value FROM i
UNION ALL
  SELECT owner_id, 'delivered_calls' AS feature, delivered_calls AS value FROM i
UNION ALL
  SELECT owner_id, 'dealer_lead_touches' AS feature, dealer_lead_touches AS value FROM i
UNION ALL
  SELECT owner_id, 'high_pressure_contacts' AS feature, high_pressure_contacts AS value FROM i
UNION ALL
  SELECT i.owner_id, 'city_tier=' || l.level AS feature, CASE WHEN i.city_tier = l.level THEN 1.0 ELSE 0.0 END AS value
  FROM i, (SELECT DISTINCT city_tier AS level FROM i) l
UNION ALL
  SELECT i.owner_id, 'acquisition_channel=' || l.level AS feature, CASE WHEN i.acquisition_channel = l.level THEN 1.0 ELSE 0.0 END AS value
  FROM i, (SELECT DISTINCT acquisition_channel AS level FROM i) l
UNION ALL
  SELECT i.owner_id, 'lifecycle_stage=' || l.level AS feature, CASE WHEN i.lifecycle_stage = l.level THEN 1.0 ELSE 0.0 END AS value
  FROM i, (SELECT DISTINCT lifecycle_stage AS level FROM i) l
UNION ALL
  SELECT i.owner_id, 'marketing_consent=' || l.level AS feature, CASE WHEN i.marketing_consent = l.level THEN 1.0 ELSE 0.0 END AS value
  FROM i, (SELECT DISTINCT marketing_consent AS level FROM i) l
UNION ALL
  SELECT i.owner_id, 'model_segment=' || l.level AS feature, CASE WHEN i.model_segment = l.level THEN 1.0 ELSE 0.0 END AS value
  FROM i, (SELECT DISTINCT model_segment AS level FROM i) l
UNION ALL
  SELECT i.owner_id, 'energy_type=' || l.level AS feature, CASE WHEN i.energy_type = l.level THEN 1.0 ELSE 0.0 END AS value
  FROM i, (SELECT DISTINCT energy_type AS level FROM i) l
UNION ALL
  SELECT i.owner_id, 'vehicle_age_bucket=' || l.level AS feature, CASE WHEN i.vehicle_age_bucket = l.level THEN 1.0 ELSE 0.0 END AS value
  FROM i, (SELECT DISTINCT vehicle_age_bucket AS level FROM i) l
