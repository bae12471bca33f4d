WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY asset_id, worth) AS line_no
    FROM ${valued_holdings}
), pages AS (
    SELECT client_id, ((line_no + 99) // 100)::INTEGER AS page_no,
           list(asset_id ORDER BY line_no) AS asset_ids, sum(worth) AS total
    FROM lines
    GROUP BY ALL
)
SELECT client_id, page_no,
       count(*) OVER (PARTITION BY client_id)::INTEGER AS page_count,
       asset_ids,
       total::VARCHAR::DOUBLE AS page_value,
       sum(total) OVER (PARTITION BY client_id ORDER BY page_no)::VARCHAR::DOUBLE AS running_value
FROM pages
