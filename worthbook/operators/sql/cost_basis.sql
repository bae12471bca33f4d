SELECT * REPLACE (
    CASE WHEN asset = 'Stocks' THEN stock_price::VARCHAR::DOUBLE
         ELSE market_value END AS market_value)
FROM ${project_holdings}
