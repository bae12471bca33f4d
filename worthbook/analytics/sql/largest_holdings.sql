SELECT client_id,
       row_number() OVER (PARTITION BY client_id ORDER BY worth DESC, asset_id, asset)::INTEGER
           AS place,
       asset_id, asset,
       worth::VARCHAR::DOUBLE AS current_market_value,
       current_market_value / sum(worth) OVER (PARTITION BY client_id)::VARCHAR::DOUBLE
           AS portfolio_share
FROM ${valued_holdings}
WHERE worth > 0
QUALIFY place <= 3
