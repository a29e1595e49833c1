WITH g AS (
  SELECT c.product_category, c.product_name, p.purchase_channel,
         COUNT(*) AS orders, COUNT(DISTINCT p.owner_id) AS buyers,
         SUM(p.gross_revenue) AS rev, SUM(p.unit_cost) AS cost, SUM(p.gross_margin) AS margin
  FROM purchases p JOIN offer_catalog c ON c.product_id = p.product_id
  WHERE p.purchase_status = 'paid'
  GROUP BY 1, 2, 3
), c AS (
  SELECT *, CAST(rev * 100 AS HUGEINT) AS rc, CAST(margin * 100 AS HUGEINT) AS mc FROM g
)
SELECT product_category, product_name, purchase_channel,
       CAST(orders AS BIGINT) AS orders, CAST(buyers AS BIGINT) AS buyers,
       CAST(rev AS DECIMAL(20, 2)) AS gross_revenue, CAST(cost AS DECIMAL(20, 2)) AS direct_cost,
       CAST(margin AS DECIMAL(20, 2)) AS gross_margin,
       CASE WHEN rc = 0 THEN NULL
            ELSE sign(mc) * sign(rc) * ((2 * abs(mc) * 10000 + abs(rc)) // (2 * abs(rc))) / 10000.0 END AS margin_rate,
       sign(rc) * ((2 * abs(rc) + orders) // (2 * orders)) / 100.0 AS avg_order_value
FROM c
