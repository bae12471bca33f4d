SELECT client_id, name, surname, percentage_assets_value_fluctuation FROM ${portfolio_fluctuation}
