SELECT * FROM ${revalue_holdings} WHERE asset = 'Cars'
