SELECT * REPLACE ([name FOR name IN conflicting_columns IF name IS NOT NULL] AS conflicting_columns)
FROM (
    SELECT 'investors' AS table_name, client_id::VARCHAR AS key_value, count(*) AS row_count,
           count(DISTINCT investors) AS distinct_rows,
           [CASE WHEN count(DISTINCT [name]) > 1 THEN 'name' END,
            CASE WHEN count(DISTINCT [surname]) > 1 THEN 'surname' END] AS conflicting_columns
    FROM investors GROUP BY client_id
    UNION ALL
    SELECT 'assets', asset_id::VARCHAR, count(*), count(DISTINCT assets),
           [CASE WHEN count(DISTINCT [asset]) > 1 THEN 'asset' END,
            CASE WHEN count(DISTINCT [client_id]) > 1 THEN 'client_id' END,
            CASE WHEN count(DISTINCT [date_market_value]) > 1 THEN 'date_market_value' END,
            CASE WHEN count(DISTINCT [market_value]) > 1 THEN 'market_value' END]
    FROM assets GROUP BY asset_id
    UNION ALL
    SELECT 'stocks', quote_date::VARCHAR, count(*), count(DISTINCT stocks),
           [CASE WHEN count(DISTINCT [interest_rate]) > 1 THEN 'interest_rate' END,
            CASE WHEN count(DISTINCT [news]) > 1 THEN 'news' END,
            CASE WHEN count(DISTINCT [stock_price]) > 1 THEN 'stock_price' END]
    FROM stocks GROUP BY quote_date
)
WHERE key_value IS NOT NULL AND row_count > 1
