WITH p AS (SELECT * FROM {{owner_profile}} x),
u AS (
  SELECT *,
    CAST(('0x' || substr(md5('target_ev:' || CAST(owner_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u_ev,
    CAST(('0x' || substr(md5('target_adas:' || CAST(owner_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u_adas,
    CAST(('0x' || substr(md5('target_fallback:' || CAST(owner_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u_fb
  FROM p
), t AS (
  SELECT owner_id,
    CASE WHEN lifecycle_stage = 'new_owner' THEN 'CMP101'
         WHEN lifecycle_stage = 'renewal_due' THEN 'CMP102'
         WHEN lifecycle_stage = 'service_due' OR service_due_days <= 45 THEN 'CMP104'
         WHEN is_ev AND u_ev < 0.56 THEN 'CMP105'
         WHEN has_advanced_driver_assist = 1 AND u_adas < 0.42 THEN 'CMP107'
         WHEN lifecycle_stage = 'dormant' THEN 'CMP106'
         WHEN u_fb < 0.42 THEN 'CMP103'
         WHEN u_fb < 0.66 THEN 'CMP108'
         ELSE 'CMP106' END AS campaign_id
  FROM u
)
SELECT t.owner_id, t.campaign_id, c.primary_product_id AS product_id
FROM t LEFT JOIN campaign_catalog c ON c.campaign_id = t.campaign_id
