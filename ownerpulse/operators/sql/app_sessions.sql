WITH acts AS (
    SELECT DISTINCT event_id, owner_id, event_ts, event_name FROM app_events WHERE event_name <> 'content_exposure'
), starts AS (
    SELECT *, (event_ts - LAG(event_ts) OVER o > INTERVAL 30 MINUTE)::INT AS fresh
    FROM acts WINDOW o AS (PARTITION BY owner_id ORDER BY event_ts, event_id)
), numbered AS (
    SELECT *, SUM(COALESCE(fresh, 0)) OVER (PARTITION BY owner_id ORDER BY event_ts, event_id) AS visit FROM starts
)
SELECT owner_id, MIN(event_ts) AS session_start, MAX(event_ts) AS session_end, COUNT(*) AS events,
       MAX((event_name IN ('purchase_intent', 'order_create'))::INT) AS has_intent
FROM numbered GROUP BY owner_id, visit
