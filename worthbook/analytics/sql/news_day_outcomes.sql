WITH held AS (
    SELECT news, date_market_value, stock_price::VARCHAR::DECIMAL(22, 6) AS basis,
           (SELECT stock_price::VARCHAR::DECIMAL(22, 6) FROM ${latest_stock_price}) AS latest
    FROM ${join_valuation_quote}
    WHERE asset = 'Stocks' AND stock_price > 0
)
SELECT news, count(*) AS holdings, count(DISTINCT date_market_value) AS quote_days,
       count(*) FILTER (basis < latest) AS winners,
       sum(latest - basis)::DOUBLE AS value_change,
       avg(100 * (latest / basis - 1)) AS mean_return,
       median(100 * (latest / basis - 1)) AS median_return
FROM held
GROUP BY news
