SELECT quote_date, stock_price
FROM stocks
WHERE stock_price IS NOT NULL AND quote_date <= DATE '2024-12-31'
ORDER BY quote_date DESC, stock_price DESC
LIMIT 1
