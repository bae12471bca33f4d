SELECT if(change > 0, 'gain', 'loss') AS direction,
       row_number() OVER (PARTITION BY change > 0 ORDER BY abs(change) DESC, client_id)::INTEGER
           AS place,
       client_id, basis::VARCHAR::DOUBLE AS market_value, change::DOUBLE AS value_change
FROM (SELECT *, round(worth - basis, 2) AS change FROM ${valued_clients})
WHERE change <> 0
QUALIFY place <= 100
