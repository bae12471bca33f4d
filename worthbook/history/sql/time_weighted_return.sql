WITH dated_states AS (
    SELECT *
    FROM (SELECT * FROM asset_updates
          UNION ALL BY NAME SELECT *, false AS removed FROM ${opening_register}),
         (SELECT DATE '2024-12-31' + range::INTEGER AS valuation_day FROM range(182))
    WHERE changed_at IS NULL OR changed_at::DATE <= valuation_day
    QUALIFY row_number() OVER (
        PARTITION BY asset_id, valuation_day ORDER BY changed_at DESC, update_id DESC) = 1
), counted AS (
    SELECT * FROM ${valued_states} WHERE NOT removed AND worth > 0
), factors AS (
    SELECT client_id, sum(today.worth)::DOUBLE / sum(yesterday.worth)::DOUBLE AS factor
    FROM counted AS today JOIN counted AS yesterday USING (asset_id, client_id)
    WHERE today.valuation_day = yesterday.valuation_day + 1
    GROUP BY client_id, today.valuation_day
)
SELECT client_id, count(*)::INTEGER AS counted_days, product(factor) AS growth_factor
FROM factors
GROUP BY client_id
