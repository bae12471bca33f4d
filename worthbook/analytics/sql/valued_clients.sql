SELECT client_id, sum(basis) AS basis, sum(worth) AS worth
FROM ${valued_holdings}
GROUP BY client_id
