WITH u AS (
  SELECT owner_id, register_date,
         CAST(('0x' || substr(md5('assign_variants:' || CAST(owner_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u
  FROM owners
)
SELECT 'exp_owner_journey_2025' AS experiment_id, owner_id,
       CASE WHEN u < 0.43 THEN 'control' WHEN u < 0.86 THEN 'treatment' ELSE 'holdout' END AS variant,
       register_date AS assigned_at
FROM u
