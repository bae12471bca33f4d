SELECT client_id,
       sum(worth)::VARCHAR::DOUBLE AS linear_value,
       sum(coalesce(basis * pow(1 + rate, age_days), worth::DOUBLE)) AS compound_value,
       count(*) FILTER (basis > 0 AND worth < 0) AS negative_holdings
FROM ${valued_holdings}
GROUP BY client_id
