SELECT owned.*, stock_price, news, interest_rate
FROM ${join_client_assets} AS owned JOIN stocks ON quote_date = date_market_value
