WITH t AS (SELECT DISTINCT touch_id, owner_id, channel, touch_status, is_high_pressure_contact FROM touches)
SELECT owner_id,
  CAST(COUNT(*) AS BIGINT) AS touchpoints_14d,
  CAST(COUNT(*) FILTER (WHERE touch_status = 'delivered' AND channel = 'call_center') AS BIGINT) AS delivered_calls,
  CAST(COUNT(*) FILTER (WHERE touch_status = 'delivered' AND channel = 'dealer_lead') AS BIGINT) AS dealer_lead_touches,
  CAST(COUNT(*) FILTER (WHERE is_high_pressure_contact = 1) AS BIGINT) AS high_pressure_contacts
FROM t GROUP BY owner_id
