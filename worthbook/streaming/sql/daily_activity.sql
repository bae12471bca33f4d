SELECT changed_at::DATE AS activity_day,
       CASE WHEN asset IN ('Savings', 'Cars', 'Stocks', 'Property') THEN asset ELSE 'Other' END
           AS asset_class,
       count(*) AS updates,
       count(*) FILTER (removed) AS removals,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late_updates,
       coalesce(sum(market_value::VARCHAR::DECIMAL(22, 6)) FILTER (NOT removed), 0)::VARCHAR::DOUBLE
           AS appraised_value
FROM (SELECT DISTINCT * FROM asset_updates)
GROUP BY ALL
