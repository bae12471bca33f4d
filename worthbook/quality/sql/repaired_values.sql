-- The year-end value of each row of the enclosing statement's table repaired, which has a basis.
SELECT *, CASE asset
    WHEN 'Stocks' THEN (SELECT stock_price::VARCHAR::DECIMAL(22, 6) FROM ${latest_stock_price})
    WHEN 'Savings' THEN basis * (1 - 0.00003 * (DATE '2024-12-31' - date_market_value)::INTEGER)
    WHEN 'Cars' THEN basis * (1 - 0.004 * (DATE '2024-12-31' - date_market_value)::INTEGER)
    WHEN 'Property' THEN basis * (1 + 0.0015 * (DATE '2024-12-31' - date_market_value)::INTEGER)
END AS worth
FROM repaired
