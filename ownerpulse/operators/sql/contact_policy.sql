WITH t AS (SELECT DISTINCT touch_id, owner_id, channel, touch_rank FROM touches)
SELECT t.touch_id, t.owner_id, t.channel, t.touch_rank,
  CAST(CASE t.channel WHEN 'organic' THEN 0 WHEN 'app_card' THEN 0.03 WHEN 'push' THEN 0.05 WHEN 'sms' THEN 0.18
       WHEN 'dealer_lead' THEN 2.80 WHEN 'call_center' THEN 6.50 END AS DECIMAL(18, 2)) AS planned_cost,
  CAST(t.channel IN ('call_center', 'sms') AND t.touch_rank >= 3 AS INTEGER) AS is_high_pressure,
  CASE WHEN o.marketing_consent = 'opt_out' THEN 0 ELSE 1 END AS deliverable
FROM t LEFT JOIN owners o ON o.owner_id = t.owner_id
