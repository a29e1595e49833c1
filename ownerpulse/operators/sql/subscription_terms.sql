SELECT p.purchase_id, p.owner_id, p.product_id, CAST(p.purchase_ts AS DATE) AS start_date,
  CAST(CAST(p.purchase_ts AS DATE) + to_months(c.subscription_months) AS DATE) AS expiry_date,
  CASE WHEN o.lifecycle_stage = 'renewal_due' THEN 'renewal_due' ELSE 'new_purchase' END AS renewal_window,
  'active' AS term_status
FROM purchases p JOIN offer_catalog c ON c.product_id = p.product_id AND c.subscription_months > 0
LEFT JOIN owners o ON o.owner_id = p.owner_id
