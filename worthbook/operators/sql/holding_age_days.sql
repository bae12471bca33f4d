SELECT *, (DATE '2024-12-31' - date_market_value)::INTEGER AS age_days
FROM ${project_holdings}
