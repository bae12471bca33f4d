WITH register AS ${updated_assets}
SELECT * FROM (
    WITH assets AS (SELECT * FROM register),
         valuation_days AS (SELECT DATE '2025-06-30' AS valuation_day),
         reported_holdings AS ${holdings_by_day}
    SELECT * EXCLUDE (valuation_day, unrounded) FROM ${report_by_day}
)
