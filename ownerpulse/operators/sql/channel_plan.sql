WITH t AS (SELECT * FROM {{campaign_targeting}} x),
a AS (SELECT DISTINCT owner_id, variant FROM variant_assignments WHERE experiment_id = 'exp_owner_journey_2025'),
j AS (
  SELECT t.owner_id, t.campaign_id, a.variant, c.primary_channel AS pc,
    CAST(('0x' || substr(md5('plan_organic:' || CAST(t.owner_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u_org,
    CAST(('0x' || substr(md5('plan_app_card:' || CAST(t.owner_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u_app,
    CAST(('0x' || substr(md5('plan_push:' || CAST(t.owner_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u_push,
    CAST(('0x' || substr(md5('plan_call:' || CAST(t.owner_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u_call
  FROM t JOIN a ON a.owner_id = t.owner_id LEFT JOIN campaign_catalog c ON c.campaign_id = t.campaign_id
), cand AS (
  SELECT owner_id, campaign_id, 1 AS ord, 'organic' AS channel FROM j WHERE variant = 'holdout' AND u_org < 0.20
  UNION ALL SELECT owner_id, campaign_id, 1, pc FROM j WHERE variant IN ('control', 'treatment') AND pc IS NOT NULL
  UNION ALL SELECT owner_id, campaign_id, 2, 'app_card' FROM j
    WHERE variant = 'treatment' AND u_app < 0.55 AND 'app_card' IS DISTINCT FROM pc
  UNION ALL SELECT owner_id, campaign_id, 3, 'push' FROM j
    WHERE variant = 'treatment' AND u_push < 0.42 AND 'push' IS DISTINCT FROM pc
  UNION ALL SELECT owner_id, campaign_id, 4, 'call_center' FROM j
    WHERE variant = 'treatment' AND campaign_id IN ('CMP102', 'CMP104') AND u_call < 0.20
      AND 'call_center' IS DISTINCT FROM pc
), r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY owner_id ORDER BY ord) AS rk FROM cand)
SELECT owner_id, campaign_id, CAST(rk AS INTEGER) AS touch_rank, channel FROM r WHERE rk <= 3
