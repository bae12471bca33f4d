SELECT client_id, name, surname, market_value, current_market_value FROM ${portfolio_fluctuation}
