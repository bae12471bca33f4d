WITH taken AS (
    SELECT *, market_value::VARCHAR::DECIMAL(24, 8) AS amount,
           date_trunc('month', date_market_value) AS month
    FROM assets
    WHERE asset IN ('Savings', 'Cars', 'Property')
      AND market_value IS NOT NULL AND date_market_value IS NOT NULL
), centred AS (
    SELECT *, median(amount) OVER (PARTITION BY asset, month) AS centre FROM taken
), spread AS (
    SELECT *, median(abs(amount - centre)) OVER (PARTITION BY asset, month) AS spread FROM centred
)
SELECT asset_id, client_id, asset, market_value, date_market_value,
       centre::DOUBLE AS median_value, spread::DOUBLE AS median_deviation
FROM spread
WHERE spread > 0 AND abs(amount - centre) > 15 * spread
