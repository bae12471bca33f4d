"""Portfolio valuation on Spark: the current value of client assets and its change over time."""

from worthbook.model import Book, Rates, Terms
from worthbook.operators.holdings import revalued_holdings
from worthbook.operators.report import client_report
from worthbook.sources.tables import read_book

__all__ = ["Book", "Rates", "Terms", "client_report", "read_book", "revalued_holdings"]
