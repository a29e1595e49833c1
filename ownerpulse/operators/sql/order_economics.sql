WITH j AS (
  SELECT p.purchase_id, p.gross_revenue, p.unit_cost, p.gross_margin,
    CAST(ROUND_EVEN(c.list_price * (1 - CAST(CAST(p.discount_rate AS VARCHAR) AS DECIMAL(20, 10))), 2) AS DECIMAL(18, 2)) AS rev,
    CAST(c.unit_cost AS DECIMAL(18, 2)) AS cost
  FROM purchases p LEFT JOIN offer_catalog c ON c.product_id = p.product_id
)
SELECT purchase_id, rev AS expected_revenue, cost AS expected_cost, CAST(rev - cost AS DECIMAL(18, 2)) AS expected_margin,
  CAST(COALESCE(rev = gross_revenue AND cost = unit_cost AND rev - cost = gross_margin, FALSE) AS INTEGER) AS matches_stored
FROM j
