WITH states AS (
    SELECT *, if(removed, NULL, client_id) AS holder,
           row_number() OVER (PARTITION BY asset_id ORDER BY changed_at NULLS FIRST, update_id) AS step
    FROM (SELECT DISTINCT * FROM asset_updates
          UNION ALL BY NAME SELECT *, false AS removed FROM ${opening_register})
    WHERE removed OR client_id IS NOT NULL
), tenures AS (
    SELECT asset_id, holder, min(step) AS first_step, max(step) AS last_step
    FROM (SELECT *, step - row_number() OVER (PARTITION BY asset_id, holder ORDER BY step) AS tenure
          FROM states WHERE holder IS NOT NULL)
    GROUP BY asset_id, holder, tenure
), dated_states AS (
    SELECT ending.update_id, tenures.asset_id, tenures.holder AS client_id,
           ending.changed_at::DATE AS disposed_on,
           if(ending.removed, 'removed', 'transferred') AS reason,
           is_exit, held.asset, held.market_value, held.date_market_value,
           if(is_exit, ending.changed_at::DATE, held.date_market_value) AS valuation_day
    FROM tenures
    JOIN states AS ending ON ending.asset_id = tenures.asset_id AND ending.step = last_step + 1
    CROSS JOIN (VALUES (false), (true)) AS sides(is_exit)
    JOIN states AS held
      ON held.asset_id = tenures.asset_id AND held.step = if(is_exit, last_step, first_step)
), figures AS (
    SELECT update_id, asset_id, client_id, disposed_on, reason,
           max(worth) FILTER (NOT is_exit) AS basis, max(worth) FILTER (is_exit) AS exit_value
    FROM ${valued_states}
    GROUP BY ALL
)
SELECT * REPLACE (basis::VARCHAR::DOUBLE AS basis, exit_value::VARCHAR::DOUBLE AS exit_value),
       (exit_value - basis)::VARCHAR::DOUBLE AS realised_gain
FROM figures
