WITH investors AS ${loaded_investors},
     assets AS ${loaded_assets},
     stocks AS ${loaded_quotes}
SELECT * FROM ${portfolio_fluctuation}
