WITH elements AS (
    SELECT unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]')) AS element
    FROM stock_files
)
SELECT element ->> 'Date' AS quote_date,
       element ->> 'Stock_Price' AS stock_price,
       element ->> 'News' AS news,
       element ->> 'Interest_Rate' AS interest_rate
FROM elements
WHERE json_type(element) = 'OBJECT'
