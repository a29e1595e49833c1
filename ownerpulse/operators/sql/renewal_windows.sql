SELECT o.owner_id, CAST(o.register_date + to_days(GREATEST(15, f.renewal_due_days)) AS DATE) AS expiry_date,
  CASE WHEN f.renewal_due_days <= 60 THEN 'due_soon' ELSE 'not_due' END AS renewal_window
FROM owners o JOIN owner_features f ON f.owner_id = o.owner_id
