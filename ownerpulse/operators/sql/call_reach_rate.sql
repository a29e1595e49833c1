WITH g AS (
  SELECT campaign_id, COUNT(*) FILTER (WHERE contact_status = 'reached') AS num, COUNT(*) AS den,
         SUM(talk_seconds) AS talk, COUNT(talk_seconds) AS tn
  FROM call_contacts GROUP BY campaign_id
)
SELECT 'call_center' AS domain, 'reach_rate' AS metric, campaign_id AS segment,
       CAST(num AS BIGINT) AS numerator, CAST(den AS BIGINT) AS denominator,
       ((2 * num * 10000 + den) // (2 * den)) / 10000.0 AS rate,
       CASE WHEN tn = 0 THEN NULL ELSE sign(talk) * ((2 * abs(talk) * 100 + tn) // (2 * tn)) / 100.0 END AS value
FROM g
