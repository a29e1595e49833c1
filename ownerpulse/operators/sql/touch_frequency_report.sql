WITH t AS (SELECT DISTINCT touch_id, owner_id, channel, touch_ts FROM touches),
w AS (
  SELECT owner_id, CAST(date_trunc('week', touch_ts) AS DATE) AS week, channel, COUNT(*) AS n
  FROM t GROUP BY 1, 2, 3
), g AS (
  SELECT channel, CASE WHEN n >= 4 THEN '4+' ELSE CAST(n AS VARCHAR) END AS touches_in_week, COUNT(*) AS ow
  FROM w GROUP BY 1, 2
), tot AS (SELECT channel, SUM(ow) AS total FROM g GROUP BY channel)
SELECT g.channel, g.touches_in_week, CAST(g.ow AS BIGINT) AS owner_weeks,
       ((2 * g.ow * 10000 + tot.total) // (2 * tot.total)) / 10000.0 AS share
FROM g JOIN tot ON tot.channel = g.channel
