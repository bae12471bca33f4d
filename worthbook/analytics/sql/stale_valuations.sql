WITH kept AS (
    SELECT *, market_value::VARCHAR::DECIMAL(22, 6) AS amount,
           (DATE '2024-12-31' - date_market_value)::INTEGER AS age
    FROM assets
    WHERE asset_id IS NOT NULL AND client_id IS NOT NULL AND date_market_value IS NOT NULL
      AND asset IS DISTINCT FROM 'Stocks'
    QUALIFY row_number() OVER (
        PARTITION BY asset_id ORDER BY date_market_value DESC, market_value DESC, client_id) = 1
)
SELECT client_id, count(*) AS asset_count, count(*) FILTER (age > 90) AS stale_count,
       coalesce(sum(amount) FILTER (age BETWEEN 91 AND 180), 0)::VARCHAR::DOUBLE AS value_91_180,
       coalesce(sum(amount) FILTER (age BETWEEN 181 AND 365), 0)::VARCHAR::DOUBLE AS value_181_365,
       coalesce(sum(amount) FILTER (age > 365), 0)::VARCHAR::DOUBLE AS value_over_365,
       first(asset_id ORDER BY age DESC, asset_id) AS oldest_asset_id,
       max(age) AS oldest_days
FROM kept
GROUP BY client_id
HAVING stale_count > 0
