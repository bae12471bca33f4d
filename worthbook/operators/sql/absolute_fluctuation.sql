SELECT client_id, name, surname, absolute_assets_value_fluctuation FROM ${portfolio_fluctuation}
