WITH act AS (
  SELECT DISTINCT e.owner_id, strftime(o.register_date, '%Y-%m') AS cohort_month,
    CASE WHEN d BETWEEN 0 AND 6 THEN 'W1_D0_6'
         WHEN d BETWEEN 7 AND 13 THEN 'W2_D7_13'
         WHEN d BETWEEN 14 AND 20 THEN 'W3_D14_20'
         WHEN d BETWEEN 21 AND 30 THEN 'W4_D21_30' END AS activity_window
  FROM (SELECT e.owner_id, date_diff('day', o.register_date, CAST(e.event_ts AS DATE)) AS d
        FROM app_events e JOIN owners o ON o.owner_id = e.owner_id
        WHERE e.event_name IN ('app_login', 'feature_use', 'content_click', 'purchase_intent', 'order_create')) e
  JOIN owners o ON o.owner_id = e.owner_id
), a AS (
  SELECT cohort_month, activity_window, COUNT(*) AS active_users
  FROM act WHERE activity_window IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT strftime(register_date, '%Y-%m') AS cohort_month, COUNT(*) AS cohort_users FROM owners GROUP BY 1
), j AS (
  SELECT a.*, s.cohort_users,
         FIRST_VALUE(active_users) OVER (PARTITION BY a.cohort_month ORDER BY activity_window) AS first_active
  FROM a JOIN s USING (cohort_month)
)
SELECT cohort_month, activity_window, CAST(cohort_users AS BIGINT) AS cohort_users,
       CAST(active_users AS BIGINT) AS active_users,
       ((2 * active_users * 10000 + cohort_users) // (2 * cohort_users)) / 10000.0 AS retention_rate,
       ((2 * active_users * 10000 + first_active) // (2 * first_active)) / 10000.0 AS indexed_to_w1
FROM j
