WITH a AS (
  SELECT DISTINCT owner_id, assigned_at FROM variant_assignments WHERE experiment_id = 'exp_owner_journey_2025'
), c AS (
  SELECT DISTINCT a.owner_id FROM a JOIN purchases p ON p.owner_id = a.owner_id
  WHERE p.purchase_status = 'paid' AND date_diff('day', a.assigned_at, CAST(p.purchase_ts AS DATE)) BETWEEN 0 AND 30
)
SELECT a.owner_id, CAST(c.owner_id IS NOT NULL AS INTEGER) AS converted_next_30d
FROM a LEFT JOIN c ON c.owner_id = a.owner_id
