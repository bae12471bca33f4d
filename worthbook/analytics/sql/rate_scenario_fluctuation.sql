WITH revalued AS (
    SELECT config_name, client_id, basis,
           CASE asset WHEN 'Savings' THEN -coalesce(inflation, 0.00003)
                      WHEN 'Cars' THEN -coalesce(depreciation, 0.004)
                      WHEN 'Property' THEN coalesce(property_revaluation, 0.0015)
           END::DECIMAL(12, 12) AS own_rate,
           coalesce(basis * (1 + own_rate * age_days)::DECIMAL(18, 12), worth) AS own_worth
    FROM ${valued_holdings}, rate_configs
)
SELECT config_name, client_id,
       sum(basis)::VARCHAR::DOUBLE AS market_value,
       sum(own_worth)::VARCHAR::DOUBLE AS current_market_value,
       sum(own_worth - basis)::VARCHAR::DOUBLE AS value_change
FROM revalued
GROUP BY ALL
