WITH v AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY owner_id ORDER BY vehicle_id) AS rn FROM owner_vehicles) x
  WHERE rn = 1
)
SELECT o.owner_id, l.converted_next_30d,
  o.city_tier, o.acquisition_channel, o.lifecycle_stage, o.marketing_consent,
  v.model_segment, v.energy_type, v.vehicle_age_bucket, v.has_advanced_driver_assist,
  f.trips_30d, f.app_sessions_30d, f.remote_commands_30d, f.driving_score, f.energy_efficiency_score,
  f.service_due_days, f.warranty_remaining_months, f.renewal_due_days, f.product_affinity_score, f.churn_risk_score,
  CAST(COALESCE(tf.touchpoints_14d, 0) AS BIGINT) AS touchpoints_14d,
  CAST(COALESCE(tf.delivered_calls, 0) AS BIGINT) AS delivered_calls,
  CAST(COALESCE(tf.dealer_lead_touches, 0) AS BIGINT) AS dealer_lead_touches,
  CAST(COALESCE(tf.high_pressure_contacts, 0) AS BIGINT) AS high_pressure_contacts
FROM owners o
JOIN owner_features f ON f.owner_id = o.owner_id
JOIN v ON v.owner_id = o.owner_id
JOIN {{conversion_label}} l ON l.owner_id = o.owner_id
LEFT JOIN {{touch_features}} tf ON tf.owner_id = o.owner_id
