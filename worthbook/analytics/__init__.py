"""Analytics on the revalued book: scenarios, risk, composition, rankings and estimates.

Unless documented otherwise, functions include only holdings with both a basis and a current value,
and sums are exact and unrounded.
"""
