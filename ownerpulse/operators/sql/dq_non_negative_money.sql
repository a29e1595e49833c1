WITH c AS (
  SELECT 'revenue_non_negative' AS check_name, COUNT(*) AS checked,
         COUNT(*) FILTER (WHERE gross_revenue < 0 OR unit_cost < 0) AS failed
  FROM purchases
)
SELECT * FROM {{check_result_columns}} r
