SELECT 'first_touch' AS attribution_model, channel, purchase_id, touch_id,
       CAST(CASE WHEN rn_first = 1 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS weight,
       CAST(gross_revenue AS DOUBLE) * CAST(CASE WHEN rn_first = 1 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS revenue_credit,
       CAST(CASE WHEN rn_first = 1 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS order_credit
FROM {{conversion_paths}} paths
