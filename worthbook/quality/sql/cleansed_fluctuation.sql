WITH prices AS (
    SELECT quote_date, max(stock_price)::VARCHAR::DECIMAL(22, 6) AS price FROM stocks GROUP BY ALL
), candidates AS (
    SELECT asset_id, client_id, known AS asset, date_market_value,
           CASE WHEN known = 'Stocks' THEN price
                ELSE market_value::VARCHAR::DECIMAL(22, 6) END AS basis
    FROM assets
    JOIN prices ON quote_date = date_market_value AND price IS NOT NULL
    JOIN (VALUES ('Savings'), ('Cars'), ('Stocks'), ('Property')) AS classes(known)
        ON lower(known) = lower(regexp_extract(asset, '^ *([A-Za-z]+) *$', 1))
    WHERE asset_id IS NOT NULL AND client_id IN (SELECT client_id FROM investors)
), repaired AS (
    SELECT * FROM candidates
    WHERE basis IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY asset_id ORDER BY date_market_value DESC, basis DESC, client_id, asset) = 1
)
SELECT client_id, count(*) AS asset_count,
       sum(basis)::VARCHAR::DOUBLE AS market_value,
       sum(worth)::VARCHAR::DOUBLE AS current_market_value,
       (sum(worth) - sum(basis))::VARCHAR::DOUBLE AS value_change
FROM ${repaired_values}
GROUP BY client_id
