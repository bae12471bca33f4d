SELECT coalesce(asset, 'All') AS asset, coalesce(month, 'All') AS valued_month,
       count(*) AS holdings, count(DISTINCT client_id) AS owners,
       sum(basis)::VARCHAR::DOUBLE AS market_value,
       sum(worth)::VARCHAR::DOUBLE AS current_market_value,
       sum(worth - basis)::VARCHAR::DOUBLE AS value_change
FROM (SELECT *, strftime(date_market_value, '%Y-%m') AS month FROM ${valued_holdings}) AS held
GROUP BY CUBE (held.asset, month)
HAVING count(*) > 0
