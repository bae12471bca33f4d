"""Models trained on the book and its change log.

Models are fitted with aggregations in a few passes over the data. Those with per-client parameters
are stored as tables and applied with joins, so they never have to fit in one process's memory.
"""
