SELECT asset_id, client_id, name, surname, asset, date_market_value, stock_price, market_value,
       age_days, worth::VARCHAR::DOUBLE AS current_market_value
FROM ${year_end_holdings}
