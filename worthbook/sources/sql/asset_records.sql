WITH lines AS (SELECT * FROM asset_lines)
SELECT file_name, line_no, fields,
       try_cast(regexp_extract(fields[1], '^-?[0-9]+$') AS BIGINT) AS asset_id,
       try_cast(regexp_extract(fields[2], '^-?[0-9]+$') AS BIGINT) AS client_id,
       nullif(fields[3], '') AS asset,
       try_cast(regexp_extract(fields[4], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS market_value,
       try_cast(regexp_extract(fields[5], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)
           AS date_market_value
FROM ${csv_records}
