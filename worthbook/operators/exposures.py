"""Aggregates that are sufficient to value any set of holdings.

Valuation is linear, so the value for any rates and date can be derived from the *exposures*: the
cost basis, the age-weighted cost basis of each rated class, and the number of stock units. These
are computed from weighted assets in a single partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from worthbook.functions.money import (
    MONEY,
    to_report_amounts,
    or_zero,
    sum_money_over_window,
    times,
)
from worthbook.model import ASSET_CLASSES, RATED_CLASSES, STOCKS, Book, Terms
from worthbook.operators.quotes import latest_price
from worthbook.operators.weights import sum_bases, sum_per_client, valued_assets

SignedRates = Mapping[str, Decimal]


def class_column_name(asset_class: str, measure: str) -> str:
    """Return the column name for an asset class and measure, such as ``cars_basis``."""
    return f"{asset_class.lower()}_{measure}"


def exposure_sums(sign_column: str | None = None) -> list[Column]:
    """Return the aggregates needed to compute the cost basis and current value of weighted assets.

    With no values to sum, ``basis`` and ``rated_basis`` are null and the others are zero.
    Rows included in a result must first go through ``scale_by_listings`` or ``in_range``.
    Asset rows where ``sign_column`` is -1 are subtracted instead of added.
    """
    holdings, days = (
        f"{sign_column} * {name}" if sign_column else name
        for name in ("holdings", "age_days")
    )
    return [
        F.expr(f"sum({holdings}) AS holdings"),
        F.expr(f"sum(if(asset = '{STOCKS}', {holdings}, 0)) AS stock_units"),
        sum_bases(sign_column).alias("basis"),
        sum_bases(sign_column, where=f"asset IN {tuple(RATED_CLASSES)}").alias(
            "rated_basis"
        ),
        *[_class_sum(name, "basis_days", weight=days) for name in RATED_CLASSES],
    ]


def class_basis_sums() -> list[Column]:
    """Return aggregates of weighted assets for each known class's cost basis, zero if absent."""
    return [_class_sum(name, "basis") for name in ASSET_CLASSES]


def _class_sum(asset_class: str, measure: str, weight: str | None = None) -> Column:
    total = sum_bases(weight, where=f"asset = '{asset_class}'")
    return or_zero(total).alias(class_column_name(asset_class, measure))


def running_sums(exposures: DataFrame, window: WindowSpec, *measures: str) -> DataFrame:
    """Convert the daily deltas in ``measures`` to running totals over ``window``."""

    def cumulative_sum(name: str) -> Column:
        is_money = exposures.schema[name].dataType == MONEY
        return (
            sum_money_over_window(name, window)
            if is_money
            else F.sum(name).over(window)
        )

    return exposures.withColumns({name: cumulative_sum(name) for name in measures})


def _rate_weighted_sum(measure: str, rates: SignedRates) -> Column:
    products = [
        times(class_column_name(name, measure), rate) for name, rate in rates.items()
    ]
    return reduce(add, products)


def rated_total(rates: SignedRates) -> Column:
    """Compute the rated classes' current value from exposures, or null if they have no basis."""
    return F.col("rated_basis") + _rate_weighted_sum("basis_days", rates)


def daily_drift(rates: SignedRates) -> Column:
    """Compute the rated classes' daily change in value from their per-class cost basis."""
    return _rate_weighted_sum("basis", rates)


def stock_total(price: Column) -> Column:
    """Compute the stock value from exposures, or null if there are no units or no price."""
    return F.when(F.col("stock_units") > 0, times(price, F.col("stock_units")))


def with_current_value(
    exposures: DataFrame, stocks: DataFrame, terms: Terms
) -> DataFrame:
    """Add ``stocks_value`` and ``current``, the total across all classes. Both default to zero."""
    stocks_value = or_zero(stock_total(latest_price(stocks, terms.as_of)))
    current = or_zero(rated_total(terms.rates.signed())) + F.col("stocks_value")
    return exposures.withColumn("stocks_value", stocks_value).withColumn(
        "current", current
    )


def client_exposures(book: Book, terms: Terms, *extra_aggs: Column) -> DataFrame:
    """Compute exposures and current value per client, over holdings with a basis and a value."""
    assets = valued_assets(book, terms.as_of)
    totals = sum_per_client(assets, book.investors, *exposure_sums(), *extra_aggs)
    return with_current_value(totals, book.stocks, terms)


def client_class_values(book: Book, terms: Terms) -> DataFrame:
    """Extend ``client_exposures`` with per-class basis and value columns, e.g. ``cars_value``."""
    value_columns = {}
    for name, rate in terms.rates.signed().items():
        basis = F.col(class_column_name(name, "basis"))
        basis_days = F.col(class_column_name(name, "basis_days"))
        value_columns[class_column_name(name, "value")] = basis + times(
            basis_days, rate
        )
    return client_exposures(book, terms, *class_basis_sums()).withColumns(value_columns)


def value_and_change_columns() -> list[Column]:
    """Return the standard report columns for ``basis``, ``current`` and their difference."""
    basis, current = F.col("basis"), F.col("current")
    return to_report_amounts(
        market_value=basis, current_market_value=current, value_change=current - basis
    )
