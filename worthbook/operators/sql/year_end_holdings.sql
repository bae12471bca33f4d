WITH valuation_days AS (SELECT DATE '2024-12-31' AS valuation_day)
SELECT * FROM ${holdings_by_day}
