"""Core valuation logic, implemented as DataFrame transformations."""
