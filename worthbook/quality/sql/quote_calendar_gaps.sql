WITH dates AS (
    SELECT quote_date AS day FROM stocks UNION SELECT date_market_value FROM assets
), unquoted AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dates
    EXCEPT SELECT quote_date FROM stocks
), gaps AS (
    SELECT min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS gap_days
    FROM (SELECT day, day - row_number() OVER (ORDER BY day)::INTEGER AS run FROM unquoted)
    GROUP BY run
)
SELECT *,
       (SELECT count(*) FROM assets
        WHERE date_market_value BETWEEN gap_start AND gap_end) AS asset_rows,
       (SELECT count(DISTINCT client_id) FROM assets
        WHERE date_market_value BETWEEN gap_start AND gap_end) AS owners,
       (SELECT stock_price::DOUBLE FROM stocks
        WHERE quote_date < gap_start AND stock_price IS NOT NULL
        ORDER BY quote_date DESC, stock_price DESC LIMIT 1) AS last_price
FROM gaps
