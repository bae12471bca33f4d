"""Weighted asset rows for computing totals without materializing individual holdings.

Duplicate quotes and client rows multiply holdings. Representing them as weights instead of rows
prevents join fan-out on duplicate keys and avoids shuffling client names with the assets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.functions.money import (
    MIN_AMOUNT,
    in_range,
    split,
    sum_remainders,
    sum_split_amounts,
)
from worthbook.functions.valuation import age_in_days
from worthbook.model import STOCKS, Book
from worthbook.operators.holdings import filter_valued_classes, with_age
from worthbook.operators.quotes import PRICE

BasisRule = Callable[[Column], Column]


def any_basis(basis: Column) -> Column:
    """Match every holding, including those with a null basis."""
    return F.lit(True)


def known_basis(basis: Column) -> Column:
    """Match holdings with a non-null basis."""
    return basis.isNotNull()


def positive_basis(basis: Column) -> Column:
    """Match holdings with a positive basis."""
    return basis >= MIN_AMOUNT


def quote_days(stocks: DataFrame, basis_rule: BasisRule = known_basis) -> DataFrame:
    """Count quotes per ``date_market_value``, and count and sum prices that pass ``basis_rule``.

    The result has one row per date, so it is safe to broadcast regardless of quote volume.
    """
    prices = stocks.selectExpr("quote_date AS date_market_value", f"{PRICE} AS price")
    flagged_prices = prices.withColumn("counts", basis_rule(F.col("price"))).selectExpr(
        "date_market_value", "counts", "if(counts, price, NULL) AS price"
    )
    units, remainder = split("price")
    daily_stats = flagged_prices.groupBy("date_market_value").agg(
        F.count("*").alias("quotes"),
        F.count_if("counts").alias("prices"),
        F.expr(f"sum({units}) AS price_units"),
        sum_remainders(remainder).alias("price_rest"),
        F.sum("price").alias("rough_price"),
    )
    return F.broadcast(daily_stats)


def basis_columns() -> dict[str, Column]:
    """Build columns for an asset's total basis over its date's quotes, joined from ``quote_days``.

    ``basis_units`` and ``basis_rest`` hold the split amount; ``rough_basis`` holds it as a double.
    """
    recorded_exprs = [*split("market_value", "quotes"), "market_value * quotes"]
    price_cols = {
        "basis_units": "price_units",
        "basis_rest": "price_rest",
        "rough_basis": "rough_price",
    }
    return {
        name: F.expr(f"if(asset = '{STOCKS}', {price_col}, {recorded_expr})")
        for (name, price_col), recorded_expr in zip(price_cols.items(), recorded_exprs)
    }


def sum_bases(weight: str | None = None, where: str | None = None) -> Column:
    """Sum the bases of weighted assets using ``sum_split_amounts``."""
    return sum_split_amounts("basis_units", "basis_rest", weight, where)


def build_weighted_assets(
    assets: DataFrame,
    stocks: DataFrame,
    as_of: date,
    basis_rule: BasisRule = known_basis,
) -> DataFrame:
    """Return the asset rows that have a quote, weighted by their number of matching quotes.

    Adds ``holdings`` (the number of matches that pass ``basis_rule``), the ``basis_columns`` for
    those matches, and ``age_days``. ``assets`` may be a stream.
    """
    match_count = F.when(F.col("asset") == STOCKS, F.col("prices")).when(
        basis_rule(F.col("market_value")), F.col("quotes")
    )
    return (
        assets.join(quote_days(stocks, basis_rule), "date_market_value")
        .select(
            *assets.columns,
            match_count.alias("holdings"),
            *[column.alias(name) for name, column in basis_columns().items()],
            age_in_days(F.col("date_market_value"), as_of).alias("age_days"),
        )
        .filter(F.col("holdings") > 0)
    )


def with_unit_weight(holdings: DataFrame, as_of: date) -> DataFrame:
    """Convert holdings to weighted assets of weight 1, using ``market_value`` as the basis."""
    units, remainder = map(F.expr, split("market_value"))
    weight_cols = {"holdings": F.lit(1), "basis_units": units, "basis_rest": remainder}
    return with_age(holdings, as_of).withColumns(weight_cols)


def valued_assets(
    book: Book, as_of: date, basis_rule: BasisRule = known_basis
) -> DataFrame:
    """Return the weighted assets that also have a current value on ``as_of``."""
    assets = filter_valued_classes(book.assets, book.stocks, as_of)
    return build_weighted_assets(assets, book.stocks, as_of, basis_rule)


def distinct_client_ids(investors: DataFrame) -> DataFrame:
    """Return the distinct non-null ``client_id`` values."""
    return investors.select("client_id").dropna().distinct()


def listings(investors: DataFrame) -> DataFrame:
    """Count the client table's rows per ``client_id`` as ``listings``."""
    return investors.groupBy("client_id").agg(F.count("*").alias("listings"))


def scale_by_listings(totals: DataFrame, *measures: str) -> DataFrame:
    """Multiply measures by ``listings`` and drop that column. Range checks apply from here on."""
    non_money = [
        name
        for name, dtype in totals.dtypes
        if name in measures and "decimal" not in dtype
    ]
    scaled = totals.withColumns(
        {name: F.expr(f"{name} * listings") for name in non_money}
    )
    return in_range(scaled, "listings").drop("listings")


def sum_per_client(
    weighted_assets: DataFrame,
    investors: DataFrame,
    *sum_exprs: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate weighted assets with ``sum_exprs``, grouped by known client and ``by``.

    Aggregating before the join avoids shuffling individual asset rows to match the client table.
    """
    totals = weighted_assets.groupBy("client_id", *by).agg(*sum_exprs)
    measures = totals.columns[1 + len(by) :]
    return scale_by_listings(totals.join(listings(investors), "client_id"), *measures)
