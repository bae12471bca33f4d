WITH prices AS (
    SELECT number,
           (SELECT stock_price::VARCHAR::DECIMAL(22, 6) FROM stocks
            WHERE stock_price IS NOT NULL AND quote_date <= DATE '2024-01-01' + number::INTEGER
            ORDER BY quote_date DESC, stock_price DESC LIMIT 1) AS price
    FROM range(-10, 366) AS days(number)
), scenarios AS (
    SELECT (earlier.price - later.price) / earlier.price AS fall
    FROM prices AS later JOIN prices AS earlier ON later.number = earlier.number + 10
    WHERE earlier.price > 0 AND later.price > 0
), clients AS (
    SELECT client_id,
           sum(if(asset = 'Stocks', worth, 0))::DOUBLE AS stocks_value,
           coalesce(sum(10 * rate * basis), 0)::DOUBLE AS gain
    FROM ${valued_holdings}
    GROUP BY client_id
), tails AS (
    SELECT client_id, stocks_value * fall - gain AS loss
    FROM clients LEFT JOIN scenarios ON true
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY loss DESC)
        <= ceil(count(*) OVER (PARTITION BY client_id) / 20)
)
SELECT client_id, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM tails
GROUP BY client_id
