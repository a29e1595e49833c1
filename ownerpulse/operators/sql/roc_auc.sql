WITH m AS (
  SELECT product_affinity_score AS s, converted_next_30d AS y FROM {{model_features}} x
  WHERE product_affinity_score IS NOT NULL
), r AS (
  SELECT s, y, RANK() OVER (ORDER BY s) AS rk, COUNT(*) OVER (PARTITION BY s) AS c FROM m
), g AS (
  SELECT COUNT(*) FILTER (WHERE y = 1) AS p, COUNT(*) FILTER (WHERE y IS DISTINCT FROM 1) AS n,
         SUM(CASE WHEN y = 1 THEN rk + (c - 1) / 2.0 ELSE 0 END) AS sr
  FROM r
)
SELECT CAST(p AS BIGINT) AS positives, CAST(n AS BIGINT) AS negatives,
       CASE WHEN p = 0 OR n = 0 THEN NULL ELSE (sr - p * (p + 1) / 2.0) / (p * n) END AS roc_auc
FROM g
