WITH e AS (SELECT DISTINCT event_id, owner_id, event_ts, event_name FROM app_events)
SELECT event_id, CAST(ROW_NUMBER() OVER (ORDER BY owner_id, event_ts, event_name, event_id) AS BIGINT) AS seq_no FROM e
