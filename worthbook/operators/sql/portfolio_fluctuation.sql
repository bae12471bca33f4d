WITH reported_holdings AS ${year_end_holdings}
SELECT * EXCLUDE (valuation_day, unrounded) FROM ${report_by_day}
