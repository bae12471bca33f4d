SELECT client_id,
       round(basis, 2)::DOUBLE AS market_value,
       round(worth, 2)::DOUBLE AS current_market_value,
       rank() OVER (ORDER BY round(basis, 2) DESC) AS basis_rank,
       rank() OVER (ORDER BY round(worth, 2) DESC) AS current_rank,
       basis_rank - current_rank AS places_gained,
       (1 + 10 * (current_rank - 1) // count(*) OVER ())::INTEGER AS decile
FROM ${valued_clients}
