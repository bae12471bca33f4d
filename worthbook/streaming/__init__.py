"""Structured Streaming jobs that incrementally update a table as files arrive in a landing folder.

The jobs use no watermarks, because updates can arrive weeks late and a ledger must not drop them.
The final table is therefore the same regardless of input order or batching.
"""
