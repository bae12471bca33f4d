SELECT asset_id, client_id, date_market_value, stock_price::DOUBLE AS basis
FROM assets JOIN stocks ON quote_date = date_market_value
WHERE asset = 'Stocks'
