WITH totals AS (
    SELECT coalesce(asset, 'All') AS asset, client_id, sum(worth) AS wealth
    FROM ${valued_holdings} AS held
    GROUP BY client_id, ROLLUP (held.asset)
    HAVING wealth > 0
), placed AS (
    SELECT *,
           row_number() OVER richest_first AS place,
           count(*) OVER (PARTITION BY asset) AS n,
           -- The sum of this total's differences from all larger ones.
           sum(wealth) OVER richest_first - wealth * place AS behind
    FROM totals
    WINDOW richest_first AS (PARTITION BY asset ORDER BY wealth DESC, client_id)
)
SELECT asset, count(*) AS owners, sum(wealth)::VARCHAR::DOUBLE AS total_value,
       max(wealth) / sum(wealth) AS largest_share,
       sum(wealth) FILTER (place <= ceil(n / 100)) / sum(wealth) AS top_percent_share,
       sum(behind) / count(*) / sum(wealth) AS gini
FROM placed
GROUP BY asset
