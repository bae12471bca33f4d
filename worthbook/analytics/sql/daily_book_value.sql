WITH valuation_days AS (
    SELECT DATE '2024-01-01' + day::INTEGER AS valuation_day FROM range(366) AS days(day)
), totals AS (
    SELECT valuation_day, asset, count(*) AS n, sum(basis) AS paid, sum(worth) AS total
    FROM ${holdings_by_day}
    WHERE date_market_value <= valuation_day AND basis IS NOT NULL AND worth IS NOT NULL
    GROUP BY ALL
)
SELECT valuation_day, asset, coalesce(n, 0) AS holdings,
       coalesce(paid, 0)::VARCHAR::DOUBLE AS market_value,
       coalesce(total, 0)::VARCHAR::DOUBLE AS current_market_value
FROM (SELECT *, unnest(['Savings', 'Cars', 'Stocks', 'Property']) AS asset FROM valuation_days)
LEFT JOIN totals USING (valuation_day, asset)
