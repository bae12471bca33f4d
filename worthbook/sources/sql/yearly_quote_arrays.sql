SELECT year(quote_date)::INTEGER AS file_year,
       row_number() OVER (
           PARTITION BY year(quote_date)
           ORDER BY quote_date DESC, stock_price DESC, news, stocks.interest_rate
       )::INTEGER AS array_position,
       quote_date, stock_price, news,
       round(interest_rate::VARCHAR::DECIMAL(38, 20), 4)::VARCHAR AS interest_rate
FROM stocks
