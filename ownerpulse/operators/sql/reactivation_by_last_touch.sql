WITH d AS (
  SELECT DISTINCT owner_id, CAST(event_ts AS DATE) AS dt FROM app_events
  WHERE event_name IN ('app_login', 'feature_use', 'content_click', 'purchase_intent', 'order_create')
), g AS (
  SELECT owner_id, dt, date_diff('day', LAG(dt) OVER (PARTITION BY owner_id ORDER BY dt), dt) AS gap FROM d
), r AS (SELECT owner_id, dt AS return_date FROM g WHERE gap >= 30 AND owner_id IN (SELECT owner_id FROM owners)),
t AS (SELECT DISTINCT touch_id, owner_id, channel, touch_ts FROM touches WHERE touch_status = 'delivered'),
td AS (
  SELECT owner_id, d AS touch_date, channel FROM (
    SELECT owner_id, CAST(touch_ts AS DATE) AS d, channel,
           ROW_NUMBER() OVER (PARTITION BY owner_id, CAST(touch_ts AS DATE) ORDER BY touch_ts DESC, touch_id DESC) AS rk
    FROM t) x
  WHERE rk = 1
), a AS (
  SELECT r.owner_id, COALESCE(td.channel, 'none') AS last_touch_channel
  FROM r ASOF LEFT JOIN td ON r.owner_id = td.owner_id AND r.return_date > td.touch_date
)
SELECT last_touch_channel, CAST(COUNT(*) AS BIGINT) AS reactivations,
       CAST(COUNT(DISTINCT owner_id) AS BIGINT) AS reactivated_owners
FROM a GROUP BY 1
