SELECT * FROM assets ANTI JOIN asset_updates USING (asset_id)
UNION ALL
SELECT asset_id, client_id, asset, market_value, date_market_value FROM ${last_updates}
WHERE NOT removed
