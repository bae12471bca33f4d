WITH amounts AS (
    SELECT asset_id, round(max(market_value)::VARCHAR::DECIMAL(22, 6), 2) AS amount
    FROM assets
    WHERE asset_id IS NOT NULL
    GROUP BY asset_id
    HAVING amount > 0
), running AS (
    SELECT *, sum(amount) OVER (ORDER BY asset_id) AS reached FROM amounts
), points AS (
    SELECT unnest(generate_series(2500000, floor(sum(amount))::BIGINT, 5000000)) AS point
    FROM amounts
)
SELECT asset_id, amount::DOUBLE AS market_value, reached::VARCHAR::DOUBLE AS running_value,
       count(*) AS hits
FROM points ASOF JOIN running ON point <= reached
GROUP BY ALL
