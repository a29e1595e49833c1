WITH p AS (SELECT * FROM {{owner_profile}} x),
a AS (
  SELECT owner_id, lifecycle_stage,
    LEAST(GREATEST(0.35 + CASE WHEN city_tier = 'T1' THEN 0.05 ELSE 0 END + CASE WHEN is_ev THEN 0.07 ELSE 0 END
      + CASE WHEN acquisition_channel = 'referral' THEN 0.04 ELSE 0 END + app_sessions_30d * 0.02, 0.02), 0.98) AS aff
  FROM p
)
SELECT owner_id, CAST(ROUND(aff, 4) AS DOUBLE) AS rule_affinity_score,
  CAST(ROUND(LEAST(GREATEST(0.62 - aff + CASE WHEN lifecycle_stage = 'dormant' THEN 0.18 ELSE 0 END, 0.02), 0.98), 4) AS DOUBLE)
    AS rule_churn_score
FROM a
