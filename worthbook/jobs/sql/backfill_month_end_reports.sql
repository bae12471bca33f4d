WITH valuation_days AS (
    SELECT last_day(make_date(2024, month, 1)) AS valuation_day FROM range(1, 13) AS months(month)
), reported_holdings AS (
    SELECT * FROM ${holdings_by_day} WHERE date_market_value <= valuation_day
)
SELECT * EXCLUDE (unrounded) FROM ${report_by_day}
