WITH j AS (
  SELECT v.vehicle_id, v.owner_id, date_diff('day', v.purchase_date, o.register_date) AS age
  FROM owner_vehicles v LEFT JOIN owners o ON o.owner_id = v.owner_id
)
SELECT vehicle_id, owner_id, CAST(age AS INTEGER) AS vehicle_age_days,
  CASE WHEN age IS NULL THEN NULL WHEN age <= 30 THEN '0-30d' WHEN age <= 90 THEN '31-90d'
       WHEN age <= 180 THEN '91-180d' WHEN age <= 365 THEN '181-365d' ELSE '366d+' END AS vehicle_age_bucket,
  CAST(CASE WHEN age IS NULL THEN NULL ELSE GREATEST(0, 36 - FLOOR(age / 30.0)) END AS INTEGER) AS warranty_remaining_months
FROM j
