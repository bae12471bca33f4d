SELECT client_id,
       sum(worth)::VARCHAR::DOUBLE AS current_market_value,
       sum(if(asset = 'Savings', -0.0001 * basis * age_days, 0))::VARCHAR::DOUBLE
           AS inflation_effect,
       sum(if(asset = 'Cars', -0.0001 * basis * age_days, 0))::VARCHAR::DOUBLE
           AS depreciation_effect,
       sum(if(asset = 'Property', 0.0001 * basis * age_days, 0))::VARCHAR::DOUBLE
           AS revaluation_effect,
       sum(if(asset = 'Stocks', 0.01 * latest_price, 0))::VARCHAR::DOUBLE AS stock_effect
FROM ${valued_holdings}
GROUP BY client_id
