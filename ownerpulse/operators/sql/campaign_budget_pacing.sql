WITH t AS (SELECT DISTINCT touch_id, campaign_id, touch_ts, touch_status, touch_cost FROM touches),
d AS (
  SELECT campaign_id, CAST(touch_ts AS DATE) AS touch_date, COUNT(*) AS touches,
         COUNT(*) FILTER (WHERE touch_status = 'delivered') AS delivered, COALESCE(SUM(touch_cost), 0) AS spend
  FROM t GROUP BY 1, 2
), c AS (SELECT d.*, SUM(spend) OVER (PARTITION BY campaign_id ORDER BY touch_date) AS cum FROM d),
k AS (
  SELECT c.*, cat.budget, cat.start_date, cat.end_date,
         CAST(c.cum * 100 AS HUGEINT) AS cc, CAST(cat.budget * 100 AS HUGEINT) AS bc
  FROM c LEFT JOIN campaign_catalog cat ON cat.campaign_id = c.campaign_id
)
SELECT campaign_id, touch_date, CAST(touches AS BIGINT) AS touches, CAST(delivered AS BIGINT) AS delivered,
       CAST(spend AS DECIMAL(20, 2)) AS spend, CAST(cum AS DECIMAL(20, 2)) AS cumulative_spend, budget,
       CASE WHEN bc IS NULL OR bc = 0 THEN NULL
            ELSE sign(cc) * sign(bc) * ((2 * abs(cc) * 10000 + abs(bc)) // (2 * abs(bc))) / 10000.0 END AS budget_used_share,
       CAST(COALESCE(touch_date BETWEEN start_date AND end_date, FALSE) AS INTEGER) AS in_flight
FROM k
