WITH t AS (SELECT DISTINCT touch_id, owner_id, is_high_pressure_contact FROM touches),
o AS (SELECT owner_id, COUNT(*) FILTER (WHERE is_high_pressure_contact = 1) AS hp FROM t GROUP BY owner_id),
g AS (SELECT COUNT(*) FILTER (WHERE hp >= 2) AS num, COUNT(*) AS den, SUM(hp) AS total FROM o)
SELECT 'contact_policy' AS domain, 'high_pressure_contact_share' AS metric, 'all_users' AS segment,
       CAST(num AS BIGINT) AS numerator, CAST(den AS BIGINT) AS denominator,
       CASE WHEN den = 0 THEN NULL ELSE ((2 * num * 10000 + den) // (2 * den)) / 10000.0 END AS rate,
       CASE WHEN den = 0 THEN NULL ELSE ((2 * total * 100 + den) // (2 * den)) / 100.0 END AS value
FROM g
