WITH m AS (SELECT * FROM {{model_features}} x),
md AS (SELECT
  median(CAST(has_advanced_driver_assist AS DOUBLE)) AS md_has_advanced_driver_assist,
  median(CAST(trips_30d AS DOUBLE)) AS md_trips_30d,
  median(CAST(app_sessions_30d AS DOUBLE)) AS md_app_sessions_30d,
  median(CAST(remote_commands_30d AS DOUBLE)) AS md_remote_commands_30d,
  median(CAST(driving_score AS DOUBLE)) AS md_driving_score,
  median(CAST(energy_efficiency_score AS DOUBLE)) AS md_energy_efficiency_score,
  median(CAST(service_due_days AS DOUBLE)) AS md_service_due_days,
  median(CAST(warranty_remaining_months AS DOUBLE)) AS md_warranty_remaining_months,
  median(CAST(renewal_due_days AS DOUBLE)) AS md_renewal_due_days,
  median(CAST(product_affinity_score AS DOUBLE)) AS md_product_affinity_score,
  median(CAST(churn_risk_score AS DOUBLE)) AS md_churn_risk_score,
  median(CAST(touchpoints_14d AS DOUBLE)) AS md_touchpoints_14d,
  median(CAST(delivered_calls AS DOUBLE)) AS md_delivered_calls,
  median(CAST(dealer_lead_touches AS DOUBLE)) AS md_dealer_lead_touches,
  median(CAST(high_pressure_contacts AS DOUBLE)) AS md_high_pressure_contacts
  FROM m)
SELECT m.owner_id, m.converted_next_30d,
  COALESCE(city_tier, 'unknown') AS city_tier,
  COALESCE(acquisition_channel, 'unknown') AS acquisition_channel,
  COALESCE(lifecycle_stage, 'unknown') AS lifecycle_stage,
  COALESCE(marketing_consent, 'unknown') AS marketing_consent,
  COALESCE(model_segment, 'unknown') AS model_segment,
  COALESCE(energy_type, 'unknown') AS energy_type,
  COALESCE(vehicle_age_bucket, 'unknown') AS vehicle_age_bucket,
  COALESCE(CAST(m.has_advanced_driver_assist AS DOUBLE), md.md_has_advanced_driver_assist) AS has_advanced_driver_assist,
  COALESCE(CAST(m.trips_30d AS DOUBLE), md.md_trips_30d) AS trips_30d,
  COALESCE(CAST(m.app_sessions_30d AS DOUBLE), md.md_app_sessions_30d) AS app_sessions_30d,
  COALESCE(CAST(m.remote_commands_30d AS DOUBLE), md.md_remote_commands_30d) AS remote_commands_30d,
  COALESCE(CAST(m.driving_score AS DOUBLE), md.md_driving_score) AS driving_score,
  COALESCE(CAST(m.energy_efficiency_score AS DOUBLE), md.md_energy_efficiency_score) AS energy_efficiency_score,
  COALESCE(CAST(m.service_due_days AS DOUBLE), md.md_service_due_days) AS service_due_days,
  COALESCE(CAST(m.warranty_remaining_months AS DOUBLE), md.md_warranty_remaining_months) AS warranty_remaining_months,
  COALESCE(CAST(m.renewal_due_days AS DOUBLE), md.md_renewal_due_days) AS renewal_due_days,
  COALESCE(CAST(m.product_affinity_score AS DOUBLE), md.md_product_affinity_score) AS product_affinity_score,
  COALESCE(CAST(m.churn_risk_score AS DOUBLE), md.md_churn_risk_score) AS churn_risk_score,
  COALESCE(CAST(m.touchpoints_14d AS DOUBLE), md.md_touchpoints_14d) AS touchpoints_14d,
  COALESCE(CAST(m.delivered_calls AS DOUBLE), md.md_delivered_calls) AS delivered_calls,
  COALESCE(CAST(m.dealer_lead_touches AS DOUBLE), md.md_dealer_lead_touches) AS dealer_lead_touches,
  COALESCE(CAST(m.high_pressure_contacts AS DOUBLE), md.md_high_pressure_contacts) AS high_pressure_contacts
FROM m, md
