WITH m AS (SELECT owner_id, product_affinity_score AS s, converted_next_30d AS y FROM {{model_features}} x),
r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY s DESC NULLS LAST, owner_id) AS pos, COUNT(*) OVER () AS n FROM m
), k AS (SELECT *, GREATEST(1, (n + 9) // 10) AS k FROM r),
g AS (
  SELECT AVG(y) AS overall, AVG(CASE WHEN pos <= k THEN y END) AS top,
         AVG(CASE WHEN pos > n - k THEN y END) AS bottom
  FROM k
)
SELECT overall AS overall_test_conversion_rate, top AS top_decile_conversion_rate,
       bottom AS bottom_decile_conversion_rate,
       CASE WHEN overall = 0 THEN 0.0 ELSE top / overall END AS top_decile_lift
FROM g
