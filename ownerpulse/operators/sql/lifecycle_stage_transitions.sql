WITH known AS (
    SELECT DISTINCT owner_id, month, lifecycle_stage FROM owner_stage_snapshots WHERE lifecycle_stage IS NOT NULL
), moves AS (
    SELECT b.month, a.lifecycle_stage AS from_stage, b.lifecycle_stage AS to_stage, COUNT(DISTINCT a.owner_id) AS owners
    FROM known a JOIN known b ON a.owner_id = b.owner_id AND b.month = a.month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, SUM(owners) OVER (PARTITION BY month, from_stage) AS from_owners,
       ROUND((owners::DECIMAL(18, 0) / from_owners)::DECIMAL(20, 12), 4)::DOUBLE AS transition_rate
FROM moves
