WITH matched AS (
    SELECT CASE WHEN asset IN ('Savings', 'Cars', 'Stocks', 'Property') THEN asset ELSE 'Other' END
               AS asset_class,
           market_value::VARCHAR::DECIMAL(22, 6) AS recorded,
           (SELECT count(*) FROM investors WHERE investors.client_id = assets.client_id) AS owners,
           (SELECT count(*) FROM stocks WHERE quote_date = date_market_value) AS quotes
    FROM assets
), reported AS (
    SELECT CASE WHEN asset IN ('Savings', 'Cars', 'Stocks', 'Property') THEN asset ELSE 'Other' END
               AS asset_class,
           count(*) AS holding_count,
           sum(basis) AS basis
    FROM ${year_end_holdings}
    GROUP BY ALL
)
SELECT asset_class,
       count(*) AS asset_rows,
       count(*) FILTER (owners = 0) AS without_client,
       count(*) FILTER (owners > 0 AND quotes = 0) AS without_quote,
       sum(greatest(owners * quotes - 1, 0))::BIGINT AS extra_holdings,
       coalesce(max(holding_count), 0) AS holdings,
       coalesce(max(basis), 0)::VARCHAR::DOUBLE AS reported_basis,
       coalesce(sum(recorded) FILTER (owners * quotes = 0), 0)::VARCHAR::DOUBLE AS dropped_value
FROM matched LEFT JOIN reported USING (asset_class)
GROUP BY asset_class
