SELECT 'linear' AS attribution_model, channel, purchase_id, touch_id,
       CAST(1.0 / touch_count AS DOUBLE) AS weight,
       CAST(gross_revenue AS DOUBLE) * CAST(1.0 / touch_count AS DOUBLE) AS revenue_credit,
       CAST(1.0 / touch_count AS DOUBLE) AS order_credit
FROM {{conversion_paths}} paths
