WITH f AS (
  SELECT owner_id, MIN(CAST(purchase_ts AS DATE)) AS d FROM purchases
  WHERE purchase_status = 'paid' AND CAST(purchase_ts AS DATE) <= DATE '2026-05-05' GROUP BY 1
), o AS (
  SELECT COALESCE(acquisition_channel, 'unknown') AS c, COALESCE(d, DATE '2026-05-05') - register_date AS t, d IS NOT NULL AS bought
  FROM owners LEFT JOIN f USING (owner_id)
), b AS (
  SELECT c, t, COUNT(*) AS buyers FROM o WHERE bought AND t >= 0 GROUP BY 1, 2
), r AS (
  SELECT b.c, b.t, b.buyers, (SELECT COUNT(*) FROM o WHERE o.c = b.c AND o.t >= b.t) AS at_risk FROM b
)
SELECT c AS acquisition_channel, CAST(t AS INTEGER) AS day, at_risk, buyers,
       1 - PRODUCT(1 - buyers / at_risk) OVER (PARTITION BY c ORDER BY t) AS bought_share
FROM r
