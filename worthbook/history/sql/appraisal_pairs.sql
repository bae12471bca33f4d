SELECT *, lag(market_value) OVER log AS previous_value,
       (date_market_value - lag(date_market_value) OVER log)::INTEGER AS elapsed_days
FROM (SELECT DISTINCT * FROM asset_updates)
WINDOW log AS (PARTITION BY asset_id ORDER BY changed_at, update_id)
QUALIFY NOT removed AND NOT lag(removed) OVER log
    AND asset = lag(asset) OVER log AND asset IN ('Savings', 'Cars', 'Property')
    AND market_value > 0 AND previous_value > 0 AND elapsed_days >= 1
