"""Pre-run data profiling of the input tables: column statistics, duplicate keys and outliers."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.functions.dates import month_of
from worthbook.functions.money import or_zero, times, to_double, to_money
from worthbook.model import ASSET_SCHEMA, RATED_CLASSES, Book
from worthbook.plans.joins import broadcast_if_small, join_skewed
from worthbook.plans.medians import flag_median_rows
from worthbook.plans.workspace import checkpoint

TABLE_KEYS = {"investors": "client_id", "assets": "asset_id", "stocks": "quote_date"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null, blank and distinct counts, and its top value frequency.

    Each column is scanned and aggregated separately, so a task only holds narrow rows.
    """

    def profile_column(name: str, dtype: str) -> DataFrame:
        value, frequency = F.col("value"), F.col("count")
        is_blank = F.trim(value) == "" if dtype == "string" else F.lit(False)
        value_counts = df.groupBy(F.col(name).alias("value")).count()
        return value_counts.agg(
            F.lit(name).alias("column_name"),
            or_zero(F.sum(frequency)).alias("row_count"),
            or_zero(F.sum(F.when(value.isNull(), frequency))).alias("null_count"),
            or_zero(F.sum(F.when(is_blank, frequency))).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            or_zero(F.max(F.when(value.isNotNull(), frequency))).alias("top_count"),
        )

    profiles = [profile_column(name, dtype) for name, dtype in df.dtypes]
    return reduce(lambda left, right: left.unionByName(right), profiles)


def profile_book(book: Book) -> DataFrame:
    """Profile the columns of all three input tables."""
    return _for_each_table(book, lambda name, df: profile_columns(df))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate keys, with the columns in which their rows conflict.

    Keys are counted first so that only rows with a duplicate key are compared.
    """
    non_key_cols = sorted(set(df.columns) - {key})
    duplicate_keys = (
        df.groupBy(key).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )

    def name_if_conflicting(name: str) -> Column:
        partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(partly_null | (F.min(name) != F.max(name)), name)

    conflicting = F.array_compact(F.array(*map(name_if_conflicting, non_key_cols)))
    return (
        join_skewed(df, duplicate_keys, key)
        .distinct()
        .groupBy(F.col(key).cast("string").alias("key_value"), "row_count")
        .agg(
            F.count("*").alias("distinct_rows"),
            conflicting.alias("conflicting_columns"),
        )
    )


def find_duplicate_book_keys(book: Book) -> DataFrame:
    """Find duplicate client ids, asset ids and quote dates, all of which inflate the report."""
    return _for_each_table(book, lambda name, df: repeated_keys(df, TABLE_KEYS[name]))


def value_outliers(assets: DataFrame, mad_threshold: int = 15) -> DataFrame:
    """Find market value outliers per asset class and month, which are likely data entry errors.

    An outlier is more than ``mad_threshold`` times the median absolute deviation (MAD) from the
    median, computed exactly. ``assets`` is scanned twice: to count each value, then to select rows.
    """
    group_cols = ["asset", "month"]
    value = F.col("market_value")
    rated_assets = (
        assets.filter(F.col("asset").isin(*RATED_CLASSES))
        .dropna(subset=["market_value", "date_market_value"])
        .withColumn("month", month_of("date_market_value"))
    )

    def with_doubled_median(
        df: DataFrame, order_col: str, amount: Column, name: str
    ) -> DataFrame:
        """Add twice the group median. As a sum of two amounts, it needs no extra decimal scale."""
        median_rows = flag_median_rows(df, group_cols, order_col, "count").filter(
            "is_middle"
        )
        medians = median_rows.groupBy(*group_cols).agg(
            (F.min(amount) + F.max(amount)).alias(name)
        )
        return join_skewed(df, broadcast_if_small(medians), *group_cols)

    counts = checkpoint(rated_assets.groupBy(*group_cols, value).count())
    amount = to_money("market_value")
    distance = F.col("doubled_distance")
    scaled_mad = F.col("fourfold_deviation")
    distances = with_doubled_median(
        counts, "market_value", amount, "doubled_median"
    ).withColumn("doubled_distance", F.abs(times(amount, 2) - F.col("doubled_median")))
    is_inlier = times(distance, 2) <= times(scaled_mad, mad_threshold)
    bounds = (
        with_doubled_median(
            distances, "doubled_distance", distance, "fourfold_deviation"
        )
        .filter(scaled_mad > 0)
        .groupBy(*group_cols)
        .agg(
            F.min(F.when(is_inlier, value)).alias("lowest"),
            F.max(F.when(is_inlier, value)).alias("highest"),
            (to_double(F.max("doubled_median")) / 2).alias("median_value"),
            (to_double(F.max(scaled_mad)) / 4).alias("median_deviation"),
        )
    )
    return (
        join_skewed(rated_assets, broadcast_if_small(bounds), *group_cols)
        .filter(~value.between(F.col("lowest"), F.col("highest")).eqNullSafe(True))
        .select(*ASSET_SCHEMA.names, "median_value", "median_deviation")
    )


def _for_each_table(
    book: Book, check: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    results = [
        check(name, df).select(F.lit(name).alias("table_name"), "*")
        for name, df in book._asdict().items()
    ]
    return reduce(lambda left, right: left.unionByName(right), results)
