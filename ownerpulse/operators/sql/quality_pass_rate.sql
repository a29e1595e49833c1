SELECT 'data_quality' AS domain, check_name AS metric, check_status AS segment,
       CAST(checked_rows - failed_rows AS BIGINT) AS numerator, CAST(checked_rows AS BIGINT) AS denominator,
       ROUND(1 - CAST(fail_rate AS DECIMAL(20, 6)), 4)::DOUBLE AS rate, CAST(failed_rows AS DOUBLE) AS value
FROM {{data_quality_report}} q
