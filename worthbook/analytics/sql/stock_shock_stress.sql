WITH shocks AS (
    SELECT unnest([-50, -30, -20, -10, 0, 10, 20]) AS shock_percent
), clients AS (
    SELECT shock_percent, client_id, sum(basis) AS paid, sum(worth) AS unshocked,
           sum(CASE WHEN asset = 'Stocks' THEN latest_price * (1 + shock_percent * 0.01)
                    ELSE worth END) AS shocked
    FROM ${valued_holdings}, shocks
    GROUP BY ALL
)
SELECT shock_percent,
       coalesce(sum(shocked), 0)::VARCHAR::DOUBLE AS book_value,
       count(*) FILTER (shocked < paid) AS clients_in_loss,
       count(*) FILTER (shocked < paid AND unshocked >= paid) AS newly_in_loss,
       coalesce(sum(paid - shocked) FILTER (shocked < paid), 0)::VARCHAR::DOUBLE AS total_loss
FROM shocks LEFT JOIN clients USING (shock_percent)
GROUP BY shock_percent
