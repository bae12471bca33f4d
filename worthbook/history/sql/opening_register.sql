SELECT * FROM assets
WHERE asset_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY asset_id ORDER BY date_market_value DESC, market_value DESC, client_id, asset) = 1
