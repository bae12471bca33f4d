WITH cars AS (
    SELECT *, market_value::VARCHAR::DECIMAL(22, 6) AS basis,
           basis * (1 - 0.004 * (DATE '2024-12-31' - date_market_value)::INTEGER) AS worth
    FROM assets
    WHERE asset = 'Cars' AND market_value > 0 AND date_market_value IS NOT NULL
)
SELECT date_trunc('month', date_market_value + 250)::DATE AS zero_month,
       count(*) AS cars, count(DISTINCT client_id) AS owners,
       sum(basis)::VARCHAR::DOUBLE AS market_value,
       sum(worth)::VARCHAR::DOUBLE AS current_market_value,
       sum(greatest(worth, 0))::VARCHAR::DOUBLE AS floored_value
FROM cars
GROUP BY zero_month
