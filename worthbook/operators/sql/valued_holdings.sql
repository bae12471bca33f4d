SELECT * FROM ${year_end_holdings} WHERE basis IS NOT NULL AND worth IS NOT NULL
