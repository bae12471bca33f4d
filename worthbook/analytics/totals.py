"""Aggregates over the whole book."""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worthbook.functions.dates import month_label, month_of
from worthbook.functions.money import (
    to_report_amounts,
    or_zero,
    sum_money,
    times,
    to_double,
    to_money,
)
from worthbook.functions.valuation import when_asset_class
from worthbook.model import ALL, ASSET_CLASSES, STOCKS, Book, Terms
from worthbook.operators.exposures import (
    SignedRates,
    running_sums,
    value_and_change_columns,
)
from worthbook.operators.holdings import with_quote
from worthbook.operators.quotes import PRICE, latest_price, price_array, price_history
from worthbook.operators.weights import (
    sum_bases,
    sum_per_client,
    valued_assets,
    build_weighted_assets,
)
from worthbook.plans.medians import flag_median_rows
from worthbook.plans.workspace import checkpoint

_CLASS_SUMS = ("holdings", "basis", "basis_days")


def daily_book_value(book: Book, start_date: date, terms: Terms) -> DataFrame:
    """Compute the book's daily value by asset class from ``start_date`` to the valuation date.

    A holding is included from its ``date_market_value`` onward. It is aggregated once, on that day,
    and carried forward by running sums over the period.
    """
    prices = price_history(book.stocks, start_date, terms.as_of)
    rates = terms.rates.signed()
    asset, day = F.col("asset"), F.col("day")
    eligible_df = book.assets.filter(asset.isin(*ASSET_CLASSES))
    eligible_df = eligible_df.filter(F.col("date_market_value") <= terms.as_of)
    start_offset = F.greatest(-F.col("age_days"), F.lit(0))
    weighted_df = build_weighted_assets(
        eligible_df, book.stocks, start_date
    ).withColumn("day", start_offset)
    client_totals = _class_sums(weighted_df, book.investors, "day")
    daily_additions = client_totals.groupBy("asset", "day").agg(
        *_cross_client_aggregates()
    )
    date_spine = book.assets.sparkSession.range(len(prices), numPartitions=1).select(
        F.explode(F.lit(list(ASSET_CLASSES))).alias("asset"),
        F.col("id").cast("int").alias("day"),
        F.lit(True).alias("shown"),
    )
    daily_df = date_spine.unionByName(daily_additions, allowMissingColumns=True)
    running_window = Window.partitionBy("asset").orderBy("day")
    totals = running_sums(daily_df, running_window, *_CLASS_SUMS)

    price = price_array(prices)[day]
    can_be_valued = (asset != STOCKS) | price.isNotNull()
    accrued_df = totals.withColumn(
        "basis_days", F.col("basis_days") + times("basis", day)
    )
    return accrued_df.filter("shown").select(
        F.date_add(F.lit(start_date), day).alias("valuation_day"),
        "asset",
        or_zero(F.when(can_be_valued, F.col("holdings"))).alias("holdings"),
        *to_report_amounts(
            market_value=or_zero(F.when(can_be_valued, F.col("basis"))),
            current_market_value=or_zero(_class_value(price, rates)),
        ),
    )


def _class_sums(
    weighted_df: DataFrame, investors: DataFrame, period_col: str
) -> DataFrame:
    """Aggregate valuation inputs by asset class and period for each client in ``investors``."""
    sums = F.sum("holdings"), sum_bases(), sum_bases(weight="age_days")
    agg_exprs = [column.alias(name) for column, name in zip(sums, _CLASS_SUMS)]
    return sum_per_client(weighted_df, investors, *agg_exprs, by=["asset", period_col])


def _cross_client_aggregates() -> list[Column]:
    count_col, *amount_cols = _CLASS_SUMS
    return [
        F.sum(count_col).alias(count_col),
        *[sum_money(name).alias(name) for name in amount_cols],
    ]


def _class_value(price: Column, rates: SignedRates) -> Column:
    values = {
        name: F.col("basis") + times("basis_days", rate) for name, rate in rates.items()
    }
    return when_asset_class(
        F.col("asset"), values | {STOCKS: times(price, F.col("holdings"))}
    )


def book_rollup(book: Book, terms: Terms) -> DataFrame:
    """Aggregate holdings, owners, value and change by class and valuation month, with subtotals.

    Sums roll up from the finest grain. Distinct owner counts are not additive, so they are computed
    separately.
    """
    dimensions = ["asset", "month"]
    valued_df = valued_assets(book, terms.as_of).withColumn(
        "month", month_of("date_market_value")
    )
    client_totals = checkpoint(_class_sums(valued_df, book.investors, "month"))
    current = _class_value(latest_price(book.stocks, terms.as_of), terms.rates.signed())
    cube_df = (
        client_totals.groupBy(*dimensions)
        .agg(*_cross_client_aggregates())
        .withColumn("current", current)
        .cube(*dimensions)
        .agg(*_cross_client_aggregates(), sum_money("current").alias("current"))
        .withColumn("cell", F.struct(*dimensions))
    )
    return cube_df.join(_owners_per_cell(client_totals), "cell").select(
        F.coalesce("asset", F.lit(ALL)).alias("asset"),
        month_label("month").alias("valued_month"),
        "holdings",
        "owners",
        *value_and_change_columns(),
    )


def _owners_per_cell(client_totals: DataFrame) -> DataFrame:
    grouping_sets = product(
        [F.col("asset"), F.lit(None)], [F.col("month"), F.lit(None)]
    )
    cells = [
        F.struct(asset.alias("asset"), month.alias("month"))
        for asset, month in grouping_sets
    ]
    return (
        client_totals.select("client_id", F.explode(F.array(*cells)).alias("cell"))
        .distinct()
        .groupBy("cell")
        .agg(F.count("*").alias("owners"))
    )


def news_day_outcomes(book: Book, as_of: date) -> DataFrame:
    """Summarize returns of stock holdings with a positive basis by the news on their quote date."""
    stock_rows = book.assets.filter(F.col("asset") == STOCKS)
    unit_count = F.count("*").alias("units")
    client_totals = sum_per_client(
        stock_rows, book.investors, unit_count, by=["date_market_value"]
    )
    daily_totals = client_totals.groupBy("date_market_value").agg(
        F.sum("units").alias("units")
    )
    quoted_df = with_quote(daily_totals, book.stocks).withColumn(
        "basis", to_money(PRICE)
    )

    units = F.col("units")
    basis = F.col("basis")
    latest = F.col("latest")
    return_pct = 100 * (to_double(latest) / to_double(basis) - 1)
    change = F.when(F.count(latest) > 0, sum_money(times(latest - basis, units)))
    # Returns are monotonic in the basis, so the median rows by basis also give the median return.
    return (
        flag_median_rows(quoted_df.filter(basis > 0), ["news"], "basis", "units")
        .withColumn("latest", latest_price(book.stocks, as_of))
        .groupBy("news")
        .agg(
            F.sum(units).alias("holdings"),
            F.count_distinct("date_market_value").alias("quote_days"),
            or_zero(F.sum(F.when(basis < latest, units))).alias("winners"),
            *to_report_amounts(value_change=change),
            (F.sum(return_pct * units) / F.sum(units)).alias("mean_return"),
            F.avg(F.when(F.col("is_middle"), return_pct)).alias("median_return"),
        )
    )
