WITH p AS (SELECT * FROM {{owner_profile}} x)
SELECT owner_id, LEAST(GREATEST(
    0.13
    + CASE city_tier WHEN 'T1' THEN 0.035 WHEN 'T2' THEN 0.024 WHEN 'T3' THEN 0.008 WHEN 'T4' THEN -0.006 ELSE 0 END
    + CASE acquisition_channel WHEN 'referral' THEN 0.036 WHEN 'service_center' THEN 0.020 WHEN 'dealer_qr' THEN 0.018
        WHEN 'brand_app' THEN 0.016 WHEN 'owner_message' THEN 0.014 WHEN 'app_store' THEN 0.002 ELSE 0 END
    + CASE lifecycle_stage WHEN 'new_owner' THEN 0.040 WHEN 'active_owner' THEN 0.034 WHEN 'service_due' THEN 0.028
        WHEN 'renewal_due' THEN 0.026 WHEN 'dormant' THEN -0.025 ELSE 0 END
    + CASE WHEN is_ev THEN 0.018 ELSE 0 END
    + LEAST(0.006 * app_sessions_30d, 0.07)
    - 0.045 * churn_risk_score, 0.03), 0.62)::DOUBLE AS rule_score
FROM p
