WITH classes AS (
    SELECT client_id, asset, sum(worth) AS total FROM ${valued_holdings} GROUP BY ALL
), shares AS (
    SELECT *, CASE WHEN total > 0 THEN
                  total / sum(greatest(total, 0)) OVER (PARTITION BY client_id) END AS share
    FROM classes
)
SELECT client_id,
       sum(if(asset = 'Savings', total, 0))::VARCHAR::DOUBLE AS savings_value,
       sum(if(asset = 'Cars', total, 0))::VARCHAR::DOUBLE AS cars_value,
       sum(if(asset = 'Stocks', total, 0))::VARCHAR::DOUBLE AS stocks_value,
       sum(if(asset = 'Property', total, 0))::VARCHAR::DOUBLE AS property_value,
       first(asset ORDER BY total DESC, asset) FILTER (total > 0) AS main_class,
       max(share) AS main_share,
       sum(share * share) AS concentration
FROM shares
GROUP BY client_id
