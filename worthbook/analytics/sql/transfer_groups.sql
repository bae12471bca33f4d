WITH held AS (
    SELECT * FROM (
        SELECT asset_id, client_id FROM assets UNION SELECT asset_id, client_id FROM asset_updates)
    WHERE asset_id IS NOT NULL AND client_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT one.client_id AS a, other.client_id AS b
    FROM held AS one JOIN held AS other USING (asset_id)
), members AS ${linked_groups}, sizes AS (
    SELECT group_id, count(DISTINCT client_id) AS group_size,
           count(DISTINCT asset_id) AS group_assets
    FROM members JOIN held USING (client_id)
    GROUP BY group_id
)
SELECT client_id, group_id, group_size, group_assets FROM members JOIN sizes USING (group_id)
