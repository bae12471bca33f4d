-- The rows of the enclosing statement's table dated_states, valued on their valuation_day.
SELECT dated_states.*,
       CASE WHEN asset = 'Stocks' THEN price
            ELSE market_value::VARCHAR::DECIMAL(22, 6) * (
                1 + (valuation_day - date_market_value)::INTEGER
                    * CASE asset WHEN 'Savings' THEN -0.00003 WHEN 'Cars' THEN -0.004
                                 WHEN 'Property' THEN 0.0015 END)::DECIMAL(12, 5)
       END AS worth
FROM dated_states
LEFT JOIN (
    SELECT valuation_day,
           (SELECT stock_price::VARCHAR::DECIMAL(22, 6) FROM stocks
            WHERE stock_price IS NOT NULL AND quote_date <= valuation_day
            ORDER BY quote_date DESC, stock_price DESC LIMIT 1) AS price
    FROM (SELECT DISTINCT valuation_day FROM dated_states)
) USING (valuation_day)
