WITH spaced AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY client_id ORDER BY changed_at)
                  + INTERVAL 30 MINUTES AS after_gap
    FROM (SELECT DISTINCT * FROM asset_updates WHERE client_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY client_id ORDER BY changed_at)
                  AS sitting
    FROM spaced
)
SELECT client_id, min(changed_at) AS session_start, max(changed_at) AS session_end,
       count(*) AS updates, count(*) FILTER (removed) AS removals
FROM numbered
GROUP BY client_id, sitting
