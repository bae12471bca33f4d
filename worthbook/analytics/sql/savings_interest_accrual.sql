WITH accounts AS (
    SELECT * FROM assets
    WHERE asset = 'Savings' AND client_id IS NOT NULL AND market_value IS NOT NULL
      AND date_market_value <= DATE '2024-12-31'
), rates AS (
    SELECT day, coalesce((
               SELECT interest_rate FROM stocks
               WHERE interest_rate IS NOT NULL AND quote_date <= day
               ORDER BY quote_date DESC, interest_rate DESC LIMIT 1), 0) AS rate
    FROM (SELECT unnest(generate_series(min(date_market_value), DATE '2024-12-31', INTERVAL 1 DAY))
          FROM accounts) AS days(day)
), grown AS (
    SELECT *, market_value * coalesce((
               SELECT product(1 + rate / 365) FROM rates WHERE day > date_market_value), 1) AS worth
    FROM accounts
)
SELECT client_id, count(*) AS accounts,
       sum(market_value::VARCHAR::DECIMAL(22, 6))::VARCHAR::DOUBLE AS deposited,
       sum(worth) AS balance,
       sum(worth * (1 - 0.00003 * (DATE '2024-12-31' - date_market_value))) AS real_balance
FROM grown
GROUP BY client_id
