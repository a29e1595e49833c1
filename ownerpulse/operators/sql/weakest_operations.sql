WITH s AS (
  SELECT domain, metric, segment, rate FROM {{operations_scorecard}} x
  WHERE domain <> 'contact_policy' AND rate IS NOT NULL
), r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY rate, domain, metric, segment) AS position FROM s
)
SELECT domain, metric, segment, rate, domain || ': ' || metric || ' / ' || segment AS label,
       CAST(position AS INTEGER) AS position
FROM r WHERE position <= 12
