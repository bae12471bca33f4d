WITH counted AS (
    SELECT *, (client_id, asset, market_value, date_market_value) AS fields FROM asset_updates
    QUALIFY row_number() OVER (PARTITION BY asset_id, changed_at ORDER BY update_id DESC) = 1
), events AS (
    SELECT * FROM counted
    WINDOW log AS (PARTITION BY asset_id ORDER BY changed_at)
    QUALIFY removed OR lag(removed, 1, true) OVER log
        OR fields IS DISTINCT FROM lag(fields) OVER log
)
SELECT asset_id, count(*) FILTER (NOT removed) OVER log::INTEGER AS version_no,
       client_id, asset, market_value, date_market_value,
       changed_at AS valid_from, lead(changed_at) OVER log AS valid_to
FROM events
WINDOW log AS (PARTITION BY asset_id ORDER BY changed_at)
QUALIFY NOT removed
