WITH g AS (
  SELECT c.product_category, SUM(p.gross_revenue) AS rev
  FROM purchases p JOIN offer_catalog c ON c.product_id = p.product_id
  WHERE p.purchase_status = 'paid'
  GROUP BY 1
)
SELECT product_category, CAST(rev AS DECIMAL(20, 2)) AS gross_revenue,
       CAST(ROW_NUMBER() OVER (ORDER BY rev DESC, product_category ASC) AS INTEGER) AS revenue_rank
FROM g
