SELECT activity_window, AVG(retention_rate) AS retention_rate, CAST(COUNT(*) AS BIGINT) AS cohorts
FROM {{cohort_retention}} r
GROUP BY activity_window
