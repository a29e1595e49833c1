SELECT owner_id,
  CASE WHEN renewal_due_days <= 60 THEN 'renewal_due_high_intent'
       WHEN service_due_days <= 45 THEN 'service_due_window'
       WHEN energy_type IN ('EV', 'PHEV') THEN 'energy_owner_cross_sell'
       WHEN lifecycle_stage = 'dormant' THEN 'dormant_reactivation'
       ELSE 'high_affinity_general' END AS reason_code
FROM {{model_features}} x
