-- Bisection for the lowest and for the highest rate at which the loss stops falling.
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT asset, elapsed_days AS days, market_value / previous_value - 1 AS growth
    FROM ${appraisal_pairs}
), halved AS (
    SELECT asset, side, min(growth / days) AS low, max(growth / days) AS high, 0 AS step
    FROM pairs, (VALUES ('lowest'), ('highest')) AS sides(side)
    GROUP BY ALL
    UNION ALL
    SELECT asset, side, if(go_up, middle, low), if(go_up, high, middle), step + 1
    FROM (
        SELECT asset, side, low, high, step, middle,
               0.05 * sum(if(abs(miss) > 0.05, sign(miss) * days, 0))::DOUBLE
                   + sum(if(abs(miss) > 0.05, 0, miss * days)) AS pull,
               pull > 0 OR (pull = 0 AND side = 'highest') AS go_up
        FROM (SELECT *, (low + high) / 2 AS middle, growth - middle * days AS miss
              FROM halved JOIN pairs USING (asset) WHERE step < 90)
        GROUP BY asset, side, low, high, step, middle
    )
), fitted AS (
    SELECT *, abs(growth - daily_rate * days) AS miss
    FROM pairs
    JOIN (SELECT asset, avg(low) AS daily_rate FROM halved WHERE step = 90 GROUP BY asset)
        USING (asset)
)
SELECT asset, count(*) AS pairs, daily_rate,
       avg(if(miss <= 0.05, miss * miss / 2, 0.05 * (miss - 0.025))) AS mean_loss
FROM fitted
GROUP BY asset, daily_rate
