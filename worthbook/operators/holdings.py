"""Row-level valuation for reports that list individual holdings.

A *holding* is an asset row inner-joined to its owner and to a quote for its date. Rows with null or
unmatched join keys are dropped, and duplicate owners or quotes fan out the asset row. Totals are
computed without these rows: see ``weights`` and ``exposures``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthbook.functions.valuation import (
    age_in_days,
    cost_basis,
    rated_amount,
    rated_value,
)
from worthbook.model import RATED_CLASSES, STOCKS, Book, Terms
from worthbook.operators.quotes import PRICE, latest_price, latest_quote
from worthbook.plans.joins import join_skewed


def with_owner(assets: DataFrame, investors: DataFrame) -> DataFrame:
    """Join each asset to the name and surname of every investor row with its ``client_id``."""
    return join_skewed(
        assets, investors.select("client_id", "name", "surname"), "client_id"
    )


def with_quote(assets: DataFrame, stocks: DataFrame) -> DataFrame:
    """Join each asset, regardless of class, to every quote with exactly the same date."""
    quotes = stocks.withColumnRenamed("quote_date", "date_market_value")
    return join_skewed(assets, quotes, "date_market_value")


def holdings(book: Book) -> DataFrame:
    """Return one row per holding, with the columns needed for valuation."""
    return with_owner(with_quote(book.assets, book.stocks), book.investors).select(
        "asset_id",
        "client_id",
        "name",
        "surname",
        "asset",
        "date_market_value",
        "stock_price",
        "market_value",
    )


def with_basis(df: DataFrame) -> DataFrame:
    """Replace ``market_value`` with the cost basis. Recorded values are ignored for stocks."""
    basis = cost_basis(F.col("asset"), F.col("market_value"), F.expr(PRICE))
    return df.withColumn("market_value", basis)


def with_age(df: DataFrame, as_of: date) -> DataFrame:
    """Add ``age_days``, the signed number of days from ``date_market_value`` to ``as_of``."""
    return df.withColumn("age_days", age_in_days(F.col("date_market_value"), as_of))


def revalue(quoted_assets: DataFrame, stocks: DataFrame, terms: Terms) -> DataFrame:
    """Add cost basis, age and current value (null for unknown classes) to assets joined to quotes.

    ``current`` holds that value as MONEY and ``current_market_value`` as the nearest double.
    """
    is_stock = F.col("asset") == STOCKS
    valuation_args = F.col("asset"), "market_value", F.col("age_days"), terms.rates
    display_price = latest_quote(stocks, terms.as_of).selectExpr(PRICE).scalar()
    display_value = F.when(is_stock, display_price).otherwise(
        rated_amount(*valuation_args)
    )
    exact_value = F.when(is_stock, latest_price(stocks, terms.as_of)).otherwise(
        rated_value(*valuation_args)
    )
    assets_with_age = with_age(with_basis(quoted_assets), terms.as_of)
    return assets_with_age.withColumns(
        {"current_market_value": display_value, "current": exact_value}
    )


def revalued_holdings(book: Book, terms: Terms) -> DataFrame:
    """Revalue all holdings, including those with no cost basis or an unknown asset class."""
    return revalue(holdings(book), book.stocks, terms).drop("current")


def filter_valued_classes(df: DataFrame, stocks: DataFrame, as_of: date) -> DataFrame:
    """Keep rows whose class can be valued: rated classes, and stocks if a price is available."""
    asset_class = F.col("asset")
    has_price = latest_price(stocks, as_of).isNotNull()
    return df.filter(
        asset_class.isin(*RATED_CLASSES) | ((asset_class == STOCKS) & has_price)
    )


def filter_valued_rows(df: DataFrame, stocks: DataFrame, as_of: date) -> DataFrame:
    """Keep revalued rows that have both a cost basis and a current value."""
    return filter_valued_classes(df.filter(F.isnotnull("market_value")), stocks, as_of)


def valued_holdings(book: Book, terms: Terms) -> DataFrame:
    """Return the revalued holdings used in analyses: those with a basis and a current value."""
    return filter_valued_rows(
        revalue(holdings(book), book.stocks, terms), book.stocks, terms.as_of
    )
