SELECT try_cast(regexp_extract(quote_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS quote_date,
       try_cast(regexp_extract(stock_price, '^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$') AS FLOAT)
           AS stock_price,
       news,
       try_cast(regexp_extract(interest_rate, '^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$') AS DOUBLE)
           AS interest_rate
FROM ${raw_quotes}
