WITH valuation_days AS (
    SELECT DATE '2024-10-01' + day::INTEGER AS valuation_day FROM range(92) AS days(day)
), totals AS (
    SELECT client_id, valuation_day, sum(worth) AS total
    FROM ${holdings_by_day}
    WHERE date_market_value <= DATE '2024-10-01' AND basis IS NOT NULL AND worth IS NOT NULL
      AND (asset <> 'Stocks' OR EXISTS (
          FROM stocks WHERE quote_date <= DATE '2024-10-01' AND stock_price IS NOT NULL))
    GROUP BY ALL
), peaks AS (
    SELECT *, min({'depth': -total, 'day': valuation_day})
                  OVER (PARTITION BY client_id ORDER BY valuation_day) AS peak
    FROM totals
)
SELECT client_id, peak.day AS peak_day, valuation_day AS trough_day,
       (-peak.depth)::VARCHAR::DOUBLE AS peak_value,
       (-peak.depth - total)::VARCHAR::DOUBLE AS drawdown
FROM peaks
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY peak.depth + total, valuation_day) = 1
