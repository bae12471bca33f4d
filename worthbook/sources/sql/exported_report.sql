SELECT * REPLACE (nullif(name, '') AS name, nullif(surname, '') AS surname)
FROM ${portfolio_fluctuation}
