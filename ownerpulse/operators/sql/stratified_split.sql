WITH m AS (SELECT owner_id, converted_next_30d FROM {{model_features}} x),
u AS (
  SELECT owner_id, converted_next_30d,
         CAST(('0x' || substr(md5('stratified_split:' || CAST(owner_id AS VARCHAR)), 1, 8)) AS UBIGINT) AS h
  FROM m
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY converted_next_30d ORDER BY h, owner_id) AS pos,
         COUNT(*) OVER (PARTITION BY converted_next_30d) AS n
  FROM u
)
SELECT owner_id, converted_next_30d, CAST(pos <= (3 * n + 5) // 10 AS INTEGER) AS is_test FROM r
