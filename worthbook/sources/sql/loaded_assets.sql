SELECT asset_id, client_id, asset, market_value, date_market_value FROM ${asset_records}
