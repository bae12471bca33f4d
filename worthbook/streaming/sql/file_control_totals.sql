SELECT file_name, count(*) AS records,
       count(*) FILTER (asset_id IS NULL OR client_id IS NULL OR date_market_value IS NULL)
           AS keyless_records,
       coalesce(sum(market_value::VARCHAR::DECIMAL(22, 6)), 0)::VARCHAR::DOUBLE AS value_total,
       min(date_market_value) AS first_date, max(date_market_value) AS last_date
FROM ${asset_records}
GROUP BY file_name
