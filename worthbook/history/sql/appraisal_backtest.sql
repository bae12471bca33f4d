WITH tested AS (
    SELECT *, market_value::VARCHAR::DECIMAL(22, 6) AS appraised,
           previous_value::VARCHAR::DECIMAL(22, 6) * (1 + elapsed_days * CASE asset
               WHEN 'Savings' THEN -0.00003 WHEN 'Cars' THEN -0.004 ELSE 0.0015 END) AS predicted,
           100 * (predicted - appraised)::DOUBLE / market_value AS miss
    FROM ${appraisal_pairs}
)
SELECT asset,
       CASE WHEN elapsed_days <= 7 THEN 'week' WHEN elapsed_days <= 30 THEN 'month'
            ELSE 'longer' END AS horizon,
       count(*) AS pairs, median(miss) AS median_error, median(abs(miss)) AS median_absolute_error,
       sum(predicted)::VARCHAR::DOUBLE AS predicted_value,
       sum(appraised)::VARCHAR::DOUBLE AS appraised_value
FROM tested
GROUP BY ALL
