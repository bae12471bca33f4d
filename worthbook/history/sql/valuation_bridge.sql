WITH valuation_days AS (
    SELECT unnest([DATE '2024-12-31', DATE '2025-06-30']) AS valuation_day
), register AS ${updated_assets}, states AS (
    SELECT if(valuation_day = DATE '2024-12-31', 'opening', 'kept') AS state, *
    FROM ${holdings_by_day}
    UNION ALL
    SELECT 'closing', *
    FROM (WITH assets AS (SELECT * FROM register) SELECT * FROM ${holdings_by_day})
    WHERE valuation_day = DATE '2025-06-30'
), parts AS (
    SELECT client_id, asset,
           if(state = 'opening', worth, 0) AS opening,
           if(state = 'kept', worth, 0) AS kept,
           if(state = 'closing', worth, 0) AS closing
    FROM states
    WHERE basis IS NOT NULL AND worth IS NOT NULL
)
SELECT client_id,
       sum(opening)::VARCHAR::DOUBLE AS opening_value,
       sum(if(asset = 'Stocks', 0, kept - opening))::VARCHAR::DOUBLE AS time_effect,
       sum(if(asset = 'Stocks', kept - opening, 0))::VARCHAR::DOUBLE AS price_effect,
       sum(closing - kept)::VARCHAR::DOUBLE AS update_effect,
       sum(closing)::VARCHAR::DOUBLE AS closing_value
FROM parts
GROUP BY client_id
