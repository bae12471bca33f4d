SELECT client_id,
       CASE WHEN asset IN ('Savings', 'Cars', 'Stocks', 'Property') THEN asset ELSE 'Other' END
           AS asset_class,
       count(*) AS asset_rows,
       coalesce(sum(market_value::VARCHAR::DECIMAL(22, 6)), 0)::VARCHAR::DOUBLE AS recorded_value
FROM ${updated_assets}
WHERE client_id IS NOT NULL
GROUP BY ALL
