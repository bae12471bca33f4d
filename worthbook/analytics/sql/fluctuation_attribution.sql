WITH classes AS (
    SELECT client_id,
           CASE WHEN asset IN ('Savings', 'Cars', 'Stocks', 'Property') THEN asset ELSE 'Other' END
               AS asset_class,
           sum(coalesce(basis, 0)) AS paid,
           sum(coalesce(worth, 0) - coalesce(basis, 0)) AS change
    FROM ${year_end_holdings}
    GROUP BY ALL
)
SELECT client_id, asset_class,
       paid::VARCHAR::DOUBLE AS market_value,
       change::VARCHAR::DOUBLE AS value_change,
       100 * value_change / nullif(sum(paid) OVER (PARTITION BY client_id), 0)
           AS contribution_points
FROM classes
