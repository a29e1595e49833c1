WITH a AS (
  SELECT DISTINCT e.owner_id
  FROM app_events e JOIN owners o ON o.owner_id = e.owner_id
  WHERE e.event_name IN ('feature_use', 'purchase_intent', 'order_create')
    AND date_diff('day', o.register_date, CAST(e.event_ts AS DATE)) BETWEEN 0 AND 30
)
SELECT CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE CAST(COUNT(a.owner_id) AS DOUBLE) / COUNT(*) END AS north_star_rate
FROM owners o LEFT JOIN a ON a.owner_id = o.owner_id
