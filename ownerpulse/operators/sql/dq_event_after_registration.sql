WITH e AS (SELECT DISTINCT event_id, owner_id, CAST(event_ts AS DATE) AS d FROM app_events),
c AS (
  SELECT 'event_time_after_registration' AS check_name, COUNT(*) AS checked,
         COUNT(*) FILTER (WHERE e.d < o.register_date) AS failed
  FROM e LEFT JOIN owners o ON o.owner_id = e.owner_id
)
SELECT * FROM {{check_result_columns}} r
