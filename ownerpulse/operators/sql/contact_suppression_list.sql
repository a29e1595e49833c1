SELECT o.owner_id,
       (o.marketing_consent IS NOT DISTINCT FROM 'opt_out')::INT AS opted_out,
       (o.owner_id IN (SELECT owner_id FROM app_events WHERE event_name = 'push_unsubscribe'))::INT AS push_unsubscribed,
       (o.owner_id IN (SELECT owner_id FROM touches WHERE is_high_pressure_contact = 1
                       GROUP BY owner_id HAVING COUNT(DISTINCT touch_id) >= 3))::INT AS over_contacted
FROM owners o
WHERE opted_out + push_unsubscribed + over_contacted > 0
