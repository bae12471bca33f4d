SELECT update_id, asset_id, client_id, changed_at, market_value,
       lag(update_id) OVER log AS previous_update_id,
       lag(market_value) OVER log AS previous_value
FROM (SELECT DISTINCT * FROM asset_updates WHERE NOT removed AND market_value > 0)
WINDOW log AS (PARTITION BY asset_id ORDER BY changed_at, update_id)
QUALIFY abs(market_value::VARCHAR::DECIMAL(22, 6) - previous_value::VARCHAR::DECIMAL(22, 6))
    > 0.25 * previous_value::VARCHAR::DECIMAL(22, 6)
