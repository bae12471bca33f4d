WITH owners AS (
    SELECT DISTINCT * FROM asset_updates WHERE NOT removed
    UNION ALL BY NAME
    SELECT asset_id, min(client_id) AS client_id FROM assets GROUP BY asset_id
), steps AS (
    SELECT *, lag(client_id) OVER (PARTITION BY asset_id ORDER BY changed_at NULLS FIRST, update_id)
                  AS from_client
    FROM owners
    WHERE client_id IS NOT NULL
)
SELECT from_client, client_id AS to_client, count(*) AS transfers,
       count(DISTINCT asset_id) AS asset_count,
       coalesce(sum(market_value::VARCHAR::DECIMAL(22, 6)), 0)::VARCHAR::DOUBLE AS recorded_value,
       min(changed_at) AS first_at, max(changed_at) AS last_at
FROM steps
WHERE from_client <> client_id
GROUP BY from_client, client_id
