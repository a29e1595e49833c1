WITH b AS (
  SELECT owner_id, strftime(register_date, '%Y-%m') AS cohort_month,
         year(register_date) * 12 + month(register_date) AS reg_month
  FROM owners
), p AS (
  SELECT owner_id, gross_revenue,
         year(CAST(purchase_ts AS DATE)) * 12 + month(CAST(purchase_ts AS DATE)) AS buy_month
  FROM purchases WHERE purchase_status = 'paid'
), lastm AS (SELECT MAX(buy_month) AS m FROM p),
s AS (SELECT cohort_month, reg_month, COUNT(*) AS n FROM b GROUP BY 1, 2),
g AS (
  SELECT s.cohort_month, s.n, o.k AS month_offset
  FROM s, lastm, range(0, 1200) o(k) WHERE o.k <= lastm.m - s.reg_month
), m AS (
  SELECT b.cohort_month, p.buy_month - b.reg_month AS month_offset,
         COUNT(DISTINCT p.owner_id) AS buyers, SUM(p.gross_revenue) AS rev
  FROM p JOIN b ON b.owner_id = p.owner_id
  WHERE p.buy_month - b.reg_month BETWEEN 0 AND 1199 GROUP BY 1, 2
), j AS (
  SELECT g.cohort_month, g.month_offset, g.n, COALESCE(m.buyers, 0) AS buyers, COALESCE(m.rev, 0) AS rev
  FROM g LEFT JOIN m ON m.cohort_month = g.cohort_month AND m.month_offset = g.month_offset
), c AS (
  SELECT *, SUM(rev) OVER (PARTITION BY cohort_month ORDER BY month_offset) AS cum FROM j
)
SELECT cohort_month, CAST(month_offset AS INTEGER) AS month_offset, CAST(n AS BIGINT) AS cohort_users,
       CAST(buyers AS BIGINT) AS buyers, CAST(rev AS DECIMAL(20, 2)) AS paid_revenue,
       CAST(cum AS DECIMAL(20, 2)) AS cumulative_revenue,
       sign(CAST(cum * 100 AS HUGEINT)) * ((2 * abs(CAST(cum * 100 AS HUGEINT)) + n) // (2 * n)) / 100.0 AS revenue_per_owner
FROM c
