SELECT CAST(event_ts AS DATE) AS event_date, event_name,
       CAST(COUNT(DISTINCT event_id) AS BIGINT) AS events, CAST(COUNT(DISTINCT owner_id) AS BIGINT) AS active_owners
FROM app_events GROUP BY 1, 2
