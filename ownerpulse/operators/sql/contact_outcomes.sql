WITH t AS (SELECT DISTINCT touch_id, owner_id, touch_rank FROM touches),
i AS (SELECT DISTINCT touch_id FROM app_events WHERE event_name = 'purchase_intent' AND touch_id IS NOT NULL)
SELECT c.contact_id, c.touch_id,
  CASE WHEN EXISTS (
         SELECT 1 FROM purchases p JOIN t t2 ON t2.touch_id = p.attributed_touch_id
         WHERE t2.owner_id = t.owner_id AND t2.touch_rank <= t.touch_rank)
       THEN 'converted'
       WHEN i.touch_id IS NOT NULL THEN 'interested'
       WHEN c.contact_status = 'reached' THEN 'refused'
       ELSE 'unreached' END AS derived_outcome
FROM call_contacts c LEFT JOIN t ON t.touch_id = c.touch_id LEFT JOIN i ON i.touch_id = c.touch_id
