WITH p AS (
  SELECT r.owner_id, r.recommended_product_id, m.product_affinity_score AS s
  FROM {{recommend_product}} r JOIN {{model_features}} m ON m.owner_id = r.owner_id
)
SELECT owner_id, recommended_product_id,
  CASE WHEN recommended_product_id = 'K105' THEN (CASE WHEN s >= 0.45 THEN 'dealer_lead' ELSE 'app_card' END)
       WHEN recommended_product_id = 'K101' AND s >= 0.55 THEN 'call_center'
       WHEN s >= 0.40 THEN 'push'
       ELSE 'app_card' END AS recommended_channel
FROM p
