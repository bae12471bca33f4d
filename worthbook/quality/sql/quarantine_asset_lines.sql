SELECT * FROM (
    SELECT file_name, line_no, CASE
        WHEN len(fields) <> 5 THEN 'field_count'
        WHEN asset_id IS NULL THEN 'asset_id'
        WHEN client_id IS NULL THEN 'client_id'
        WHEN fields[3] NOT IN ('Savings', 'Cars', 'Stocks', 'Property') THEN 'asset'
        WHEN market_value IS NULL AND NOT (asset = 'Stocks' AND fields[4] = '') THEN 'market_value'
        WHEN date_market_value IS NULL THEN 'date_market_value'
    END AS reason
    FROM ${asset_records}
)
WHERE reason IS NOT NULL
