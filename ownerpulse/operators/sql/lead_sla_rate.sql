WITH g AS (
  SELECT lead_type, COUNT(*) FILTER (WHERE sla_hours <= 24) AS num, COUNT(*) AS den, AVG(sla_hours) AS m
  FROM dealer_leads GROUP BY lead_type
)
SELECT 'dealer_lead' AS domain, 'within_24h_sla_rate' AS metric, lead_type AS segment,
       CAST(num AS BIGINT) AS numerator, CAST(den AS BIGINT) AS denominator,
       ((2 * num * 10000 + den) // (2 * den)) / 10000.0 AS rate, ROUND(m, 2) AS value
FROM g
