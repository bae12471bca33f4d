SELECT * FROM (
    SELECT *, CASE
        WHEN client_id IS NULL THEN 'no_client'
        WHEN NOT EXISTS (FROM investors WHERE investors.client_id = assets.client_id)
            THEN 'unknown_client'
        WHEN date_market_value IS NULL THEN 'no_date'
        WHEN NOT EXISTS (FROM stocks WHERE quote_date = date_market_value) THEN 'no_quote'
        WHEN asset IS NULL OR asset NOT IN ('Savings', 'Cars', 'Stocks', 'Property')
            THEN 'unknown_class'
        WHEN asset = 'Stocks' AND NOT EXISTS (
            FROM stocks WHERE quote_date = date_market_value AND stock_price IS NOT NULL
        ) THEN 'no_price'
        WHEN asset <> 'Stocks' AND market_value IS NULL THEN 'no_value'
    END AS reason
    FROM assets
)
WHERE reason IS NOT NULL
