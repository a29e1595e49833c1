SELECT cohort_month,
  MAX(CASE WHEN activity_window = 'W1_D0_6' THEN retention_rate END) AS W1_D0_6,
  MAX(CASE WHEN activity_window = 'W2_D7_13' THEN retention_rate END) AS W2_D7_13,
  MAX(CASE WHEN activity_window = 'W3_D14_20' THEN retention_rate END) AS W3_D14_20,
  MAX(CASE WHEN activity_window = 'W4_D21_30' THEN retention_rate END) AS W4_D21_30
FROM {{cohort_retention}} r
GROUP BY cohort_month
