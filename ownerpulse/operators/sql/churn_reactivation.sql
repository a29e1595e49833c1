WITH d AS (
  SELECT DISTINCT owner_id, CAST(event_ts AS DATE) AS dt FROM app_events
  WHERE event_name IN ('app_login', 'feature_use', 'content_click', 'purchase_intent', 'order_create')
), g AS (
  SELECT owner_id, date_diff('day', LAG(dt) OVER (PARTITION BY owner_id ORDER BY dt), dt) AS gap FROM d
), o AS (
  SELECT owner_id, COUNT(*) FILTER (WHERE gap >= 30) AS r FROM g GROUP BY owner_id
), j AS (
  SELECT COALESCE(w.acquisition_channel, 'unknown') AS acquisition_channel, o.r
  FROM owners w JOIN o ON o.owner_id = w.owner_id
), s AS (
  SELECT acquisition_channel, COUNT(*) AS n, COUNT(*) FILTER (WHERE r > 0) AS k, SUM(r) AS total
  FROM j GROUP BY 1
)
SELECT acquisition_channel, CAST(n AS BIGINT) AS active_owners, CAST(k AS BIGINT) AS reactivated_owners,
       CAST(total AS BIGINT) AS reactivations, ((2 * k * 10000 + n) // (2 * n)) / 10000.0 AS reactivation_rate
FROM s
