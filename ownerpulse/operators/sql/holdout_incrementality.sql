WITH assigned AS (
    SELECT DISTINCT owner_id, variant, assigned_at FROM variant_assignments WHERE experiment_id = 'exp_owner_journey_2025'
), owner_orders AS (
    SELECT a.owner_id, a.variant, COUNT(p.purchase_id) > 0 AS converted, COALESCE(SUM(p.gross_revenue), 0) AS revenue
    FROM assigned a LEFT JOIN purchases p ON p.owner_id = a.owner_id AND p.purchase_status = 'paid'
        AND p.purchase_ts::DATE - a.assigned_at BETWEEN 0 AND 30
    GROUP BY ALL
), arms AS (
    SELECT variant, COUNT(*) AS n, AVG(converted::INT) AS p, SUM(revenue)::DOUBLE / COUNT(*) AS r FROM owner_orders GROUP BY variant
), costs AS (
    SELECT a.variant, SUM(t.touch_cost) AS cost
    FROM assigned a JOIN (SELECT DISTINCT touch_id, owner_id, touch_ts, touch_cost FROM touches) t ON t.owner_id = a.owner_id
    WHERE t.touch_ts::DATE - a.assigned_at BETWEEN 0 AND 30 GROUP BY a.variant
)
SELECT x.variant, x.n AS assigned_users, x.p - h.p AS conversion_lift,
       x.p - h.p - 1.96::DOUBLE * SQRT(x.p * (1 - x.p) / x.n + h.p * (1 - h.p) / h.n) AS ci_low,
       x.p - h.p + 1.96::DOUBLE * SQRT(x.p * (1 - x.p) / x.n + h.p * (1 - h.p) / h.n) AS ci_high,
       (x.p - h.p) * x.n AS incremental_orders, (x.r - h.r) * x.n AS incremental_revenue,
       COALESCE(c.cost, 0)::DECIMAL(20, 2) AS contact_cost,
       ((x.r - h.r) * x.n - contact_cost::DOUBLE) / NULLIF(contact_cost::DOUBLE, 0) AS incremental_roi
FROM arms x LEFT JOIN (SELECT * FROM arms WHERE variant = 'holdout') h ON TRUE LEFT JOIN costs c ON c.variant = x.variant
WHERE x.variant <> 'holdout'
