WITH opening AS (
    SELECT asset_id, client_id, coalesce(market_value, 0)::VARCHAR::DECIMAL(22, 6) AS amount
    FROM ${opening_register}
), closing AS (
    SELECT asset_id, client_id, coalesce(market_value, 0)::VARCHAR::DECIMAL(22, 6) AS amount
    FROM ${merge_asset_updates}
), kept AS (
    SELECT opening.client_id AS giver, closing.client_id AS receiver,
           opening.amount AS was, closing.amount - opening.amount AS change
    FROM opening JOIN closing USING (asset_id)
), entries(line, client_id, amount) AS (
    SELECT 'opening', client_id, amount FROM opening
    UNION ALL SELECT 'added', client_id, amount FROM closing ANTI JOIN opening USING (asset_id)
    UNION ALL SELECT 'disposed', client_id, amount FROM opening ANTI JOIN closing USING (asset_id)
    UNION ALL SELECT 'in', receiver, was FROM kept WHERE giver IS DISTINCT FROM receiver
    UNION ALL SELECT 'out', giver, was FROM kept WHERE giver IS DISTINCT FROM receiver
    UNION ALL SELECT 'reappraised', receiver, change FROM kept
    UNION ALL SELECT 'closing', client_id, amount FROM closing
)
SELECT client_id,
       sum(if(line = 'opening', amount, 0))::VARCHAR::DOUBLE AS opening_value,
       sum(if(line = 'added', amount, 0))::VARCHAR::DOUBLE AS added,
       sum(if(line = 'disposed', amount, 0))::VARCHAR::DOUBLE AS disposed,
       sum(if(line = 'in', amount, 0))::VARCHAR::DOUBLE AS transferred_in,
       sum(if(line = 'out', amount, 0))::VARCHAR::DOUBLE AS transferred_out,
       sum(if(line = 'reappraised', amount, 0))::VARCHAR::DOUBLE AS reappraised,
       sum(if(line = 'closing', amount, 0))::VARCHAR::DOUBLE AS closing_value
FROM entries
GROUP BY client_id
