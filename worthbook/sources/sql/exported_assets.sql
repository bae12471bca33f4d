SELECT * REPLACE (nullif(asset, '') AS asset) FROM assets
