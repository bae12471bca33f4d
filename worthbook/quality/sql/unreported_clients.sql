SELECT clients.client_id,
       CASE WHEN count(assets.client_id) = 0 THEN 'no_assets' ELSE 'no_quote' END AS reason,
       count(assets.client_id) AS asset_rows,
       max(date_market_value) AS newest_date
FROM (SELECT client_id FROM investors EXCEPT SELECT client_id FROM ${project_holdings}) AS clients
LEFT JOIN assets ON assets.client_id = clients.client_id
WHERE clients.client_id IS NOT NULL
GROUP BY clients.client_id
