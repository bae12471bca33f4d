WITH reported_holdings AS ${year_end_holdings}
SELECT client_id, name, surname, market_value, unrounded::VARCHAR::DOUBLE AS current_market_value
FROM ${report_by_day}
