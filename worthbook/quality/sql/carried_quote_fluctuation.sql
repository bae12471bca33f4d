WITH repaired AS (
    SELECT *,
           CASE WHEN asset = 'Stocks' THEN (
               SELECT stock_price::VARCHAR::DECIMAL(22, 6) FROM stocks
               WHERE stock_price IS NOT NULL AND quote_date <= date_market_value
               ORDER BY quote_date DESC, stock_price DESC LIMIT 1
           ) ELSE market_value::VARCHAR::DECIMAL(22, 6) END AS basis,
           NOT EXISTS (FROM stocks WHERE quote_date = date_market_value) AS rescued
    FROM assets
    WHERE date_market_value IS NOT NULL AND client_id IN (SELECT client_id FROM investors)
)
SELECT client_id, count(*) AS asset_count, count(*) FILTER (rescued) AS rescued_count,
       sum(basis)::VARCHAR::DOUBLE AS market_value,
       sum(worth)::VARCHAR::DOUBLE AS current_market_value,
       sum(worth - basis)::VARCHAR::DOUBLE AS value_change
FROM ${repaired_values}
WHERE basis IS NOT NULL AND worth IS NOT NULL
GROUP BY client_id
