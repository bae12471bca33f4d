SELECT asset_id, client_id, name, surname, asset, date_market_value, stock_price, market_value
FROM ${join_valuation_quote}
