SELECT owner_id,
  CASE WHEN renewal_due_days <= 60 THEN 'K101'
       WHEN service_due_days <= 45 THEN 'K105'
       WHEN energy_type IN ('EV', 'PHEV') THEN 'K106'
       WHEN has_advanced_driver_assist = 1 THEN 'K107'
       ELSE 'K108' END AS recommended_product_id
FROM {{model_features}} x
