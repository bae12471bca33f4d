-- Every holding on every day of the enclosing statement's table valuation_days, in decimals.
WITH priced_days AS (
    SELECT valuation_day,
           (SELECT stock_price::VARCHAR::DECIMAL(22, 6) FROM stocks
            WHERE stock_price IS NOT NULL AND quote_date <= valuation_day
            ORDER BY quote_date DESC, stock_price DESC LIMIT 1) AS latest_price
    FROM valuation_days
), aged AS (
    SELECT *,
           market_value::VARCHAR::DECIMAL(22, 6) AS basis,
           (valuation_day - date_market_value)::INTEGER AS age_days,
           CASE asset WHEN 'Savings' THEN -0.00003 WHEN 'Cars' THEN -0.004
                      WHEN 'Property' THEN 0.0015 END AS rate
    FROM ${cost_basis}, priced_days
)
SELECT *,
       (1 + rate * age_days)::DECIMAL(12, 5) AS factor,
       CASE WHEN asset = 'Stocks' THEN latest_price ELSE basis * factor END AS worth
FROM aged
