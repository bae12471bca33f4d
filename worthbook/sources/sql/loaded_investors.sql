WITH lines AS (SELECT * FROM investor_lines)
SELECT try_cast(regexp_extract(fields[1], '^-?[0-9]+$') AS BIGINT) AS client_id,
       nullif(fields[2], '') AS name,
       nullif(fields[3], '') AS surname
FROM ${csv_records}
