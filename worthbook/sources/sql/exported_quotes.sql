SELECT * REPLACE (round(interest_rate::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS interest_rate)
FROM stocks
