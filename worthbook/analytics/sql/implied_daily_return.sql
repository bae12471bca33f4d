-- Bisection on the range of plausible factors.
WITH RECURSIVE clients AS MATERIALIZED (
    SELECT client_id, count(*) AS holdings, sum(worth)::VARCHAR::DOUBLE AS target,
           list({'basis': basis::DOUBLE, 'days': age_days}) AS parts
    FROM ${valued_holdings}
    WHERE basis > 0 AND age_days > 0
    GROUP BY client_id
), halved AS (
    SELECT client_id, 1.0::DOUBLE AS middle, 0.1::DOUBLE AS reach, 0 AS step
    FROM clients
    WHERE target BETWEEN list_sum([p.basis * pow(0.9 - 1e-13, p.days) FOR p IN parts])
                     AND list_sum([p.basis * pow(1.1 + 1e-13, p.days) FOR p IN parts])
    UNION ALL
    SELECT client_id,
           middle + reach / 2
               * sign(target - list_sum([p.basis * pow(middle, p.days) FOR p IN parts])),
           reach / 2, step + 1
    FROM halved JOIN clients USING (client_id)
    WHERE step < 50
)
SELECT client_id, holdings, target AS current_market_value, middle AS daily_factor
FROM clients LEFT JOIN (FROM halved WHERE step = 50) USING (client_id)
