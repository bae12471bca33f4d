SELECT *, NULL::BIGINT AS last_update_id
FROM ${opening_register} AS opening ANTI JOIN asset_updates USING (asset_id)
UNION ALL
SELECT asset_id, client_id, asset, market_value, date_market_value, update_id FROM ${last_updates}
WHERE NOT removed
