"""Sampling of the book for quick estimates and audits."""

from __future__ import annotations

from decimal import Decimal
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.functions.money import (
    to_report_amounts,
    money_literal,
    or_zero,
    round_to_cents,
    to_money,
)
from worthbook.model import ASSET_CLASSES, Book, Terms
from worthbook.operators.holdings import filter_valued_rows, revalue, with_quote
from worthbook.operators.weights import distinct_client_ids, listings
from worthbook.plans.joins import broadcast_if_small, join_skewed, filter_by_keys
from worthbook.plans.ordered import SlicedWindowGroups

SAMPLE_ONE_IN = 20
AUDIT_INTERVAL = 5_000_000


def sample_holdings(
    book: Book, terms: Terms, seed: int, one_in: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Sample valued holdings with probability ``1/one_in``. Materialize the result before reuse.

    Assets are sampled before the join to clients, so only the sample is shuffled. The few clients
    with duplicate records produce duplicate holdings, which are sampled independently.
    """
    revalued_df = revalue(with_quote(book.assets, book.stocks), book.stocks, terms)
    valued_df = filter_valued_rows(
        revalued_df.drop("news", "interest_rate", "current"), book.stocks, terms.as_of
    )
    duplicate_clients = listings(book.investors).filter(F.col("listings") > 1)
    duplicate_holdings = (
        join_skewed(valued_df, broadcast_if_small(duplicate_clients), "client_id")
        .withColumn("listings", F.explode(F.sequence(F.lit(2), "listings")))
        .drop("listings")
    )
    primary_seed, duplicate_seed = Random(seed).sample(range(2**62), 2)
    sampled_df = filter_by_keys(
        valued_df.sample(1 / one_in, primary_seed), distinct_client_ids(book.investors)
    )
    return sampled_df.unionByName(duplicate_holdings.sample(1 / one_in, duplicate_seed))


def estimate_book(sample: DataFrame, one_in: int = SAMPLE_ONE_IN) -> DataFrame:
    """Return the Horvitz-Thompson estimate of current value and its standard error per class."""

    def estimate_class(asset: str) -> Column:
        value = F.when(F.col("asset") == asset, F.col("current_market_value"))
        sum_of_squares = or_zero(F.sum(F.pow(value, 2)))
        return F.struct(
            F.lit(asset).alias("asset"),
            F.count(value).alias("sampled"),
            (one_in * or_zero(F.sum(value))).alias("estimated_value"),
            F.sqrt(one_in * (one_in - 1) * sum_of_squares).alias("standard_error"),
        )

    estimates = F.array(*map(estimate_class, ASSET_CLASSES)).alias("estimates")
    return sample.agg(estimates).select(F.inline("estimates"))


def audit_sample(
    assets: DataFrame, interval: int = AUDIT_INTERVAL, start_point: int | None = None
) -> DataFrame:
    """Select assets by monetary-unit sampling, at fixed intervals of their cumulative value.

    Assets are deduplicated by id, keeping the highest positive value. ``start_point`` must lie in
    the first interval and defaults to its midpoint.
    """
    start_point = interval // 2 if start_point is None else start_point
    if not 0 < start_point <= interval:
        raise ValueError(
            f"the first point must lie in the first interval, not at {start_point}"
        )
    value = F.col("market_value")
    running_value = F.col("running_value")
    asset_values = (
        assets.filter(F.isnotnull("asset_id") & (value > 0))
        .groupBy("asset_id")
        .agg(round_to_cents(to_money("max(market_value)")).alias("market_value"))
    )

    def count_points_up_to(amount: Column) -> Column:
        offset, step = (
            F.expr(money_literal(Decimal(n)))
            for n in (interval - start_point, interval)
        )
        return F.call_function("div", amount + offset, step)

    hits = count_points_up_to(running_value) - count_points_up_to(running_value - value)
    return (
        SlicedWindowGroups([], ["asset_id"])
        .with_sums(asset_values, value=value)
        .select(
            "asset_id",
            *to_report_amounts("market_value", "running_value"),
            hits.alias("hits"),
        )
        .filter(F.col("hits") > 0)
    )
