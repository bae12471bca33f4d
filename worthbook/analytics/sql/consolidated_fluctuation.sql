SELECT coalesce(persons.group_id, client_id) AS group_id,
       count(DISTINCT client_id) AS portfolios,
       count(*) AS holdings,
       sum(basis)::VARCHAR::DOUBLE AS market_value,
       sum(worth)::VARCHAR::DOUBLE AS current_market_value,
       sum(worth - basis)::VARCHAR::DOUBLE AS value_change
FROM ${valued_holdings} AS held LEFT JOIN ${duplicate_client_groups} AS persons USING (client_id)
GROUP BY 1
