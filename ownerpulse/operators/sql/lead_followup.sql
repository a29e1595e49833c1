WITH o AS (
  SELECT attributed_touch_id AS touch_id, MIN(purchase_id) AS pid FROM purchases
  WHERE attributed_touch_id IS NOT NULL GROUP BY 1
)
SELECT l.lead_id,
  CASE WHEN l.sla_hours IS NULL THEN NULL
       ELSE CAST(l.created_at + to_hours(GREATEST(1, CAST(round_even(l.sla_hours, 0) AS INTEGER))) AS DATE) END
    AS first_contact_date,
  o.pid AS converted_purchase_id,
  CASE WHEN o.pid IS NOT NULL THEN 'converted' ELSE l.lead_status END AS derived_status
FROM dealer_leads l LEFT JOIN o ON o.touch_id = l.touch_id
