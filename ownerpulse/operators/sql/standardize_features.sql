WITH oh AS (SELECT * FROM {{one_hot_features}} x),
sp AS (SELECT * FROM {{stratified_split}} y),
st AS (
  SELECT oh.feature, AVG(oh.value) AS m, STDDEV_POP(oh.value) AS s
  FROM oh JOIN sp ON sp.owner_id = oh.owner_id WHERE sp.is_test = 0 GROUP BY oh.feature
)
SELECT oh.owner_id, oh.feature,
       (oh.value - COALESCE(st.m, 0.0)) / (CASE WHEN st.s IS NULL OR st.s = 0 THEN 1.0 ELSE st.s END) AS value
FROM oh LEFT JOIN st ON st.feature = oh.feature
