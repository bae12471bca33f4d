-- The report over the enclosing statement's table reported_holdings.
WITH totals AS (
    SELECT valuation_day, client_id, name, surname,
           sum(round(basis, 2)) AS market,
           sum(if(asset = 'Stocks', round(latest_price, 2), round(basis, 2) * factor)) AS unrounded
    FROM reported_holdings
    GROUP BY ALL
), in_cents AS (
    SELECT *,
           (market * 100)::HUGEINT AS whole,
           ((round(unrounded, 2) - market) * 100)::HUGEINT AS part
    FROM totals
)
SELECT valuation_day, client_id, name, surname,
       market::DOUBLE AS market_value,
       round(unrounded, 2)::DOUBLE AS current_market_value,
       part / 100 AS absolute_assets_value_fluctuation,
       -- Whole-number division, because a division of decimals would be done in doubles.
       sign(part) * sign(whole) * ((2000000 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0))
           / 10000 AS percentage_assets_value_fluctuation,
       unrounded
FROM in_cents
