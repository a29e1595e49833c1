WITH t AS (SELECT DISTINCT touch_id, owner_id, channel, touch_ts, touch_status, touch_cost FROM touches)
SELECT CAST(touch_ts AS DATE) AS touch_date, channel, CAST(COUNT(*) AS BIGINT) AS touches,
       CAST(COUNT(*) FILTER (WHERE touch_status = 'delivered') AS BIGINT) AS delivered,
       CAST(COUNT(DISTINCT owner_id) AS BIGINT) AS touched_owners,
       CAST(COALESCE(SUM(touch_cost), 0) AS DECIMAL(20, 2)) AS touch_cost
FROM t GROUP BY 1, 2
