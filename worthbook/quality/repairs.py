"""Valuations that cleanse the input first, unlike the standard report, which uses it as is."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.functions.money import in_range
from worthbook.functions.valuation import when_asset_class
from worthbook.model import ASSET_CLASSES, ASSET_SCHEMA, Book, Terms
from worthbook.operators.exposures import (
    exposure_sums,
    value_and_change_columns,
    with_current_value,
)
from worthbook.operators.holdings import filter_valued_classes, with_basis
from worthbook.operators.quotes import forward_fill, max_per_date
from worthbook.operators.weights import (
    distinct_client_ids,
    with_unit_weight,
    quote_days,
)
from worthbook.plans.joins import filter_by_keys
from worthbook.plans.ordered import first_per_group


def normalize_asset_class(asset: Column) -> Column:
    """Return the canonical asset class or null, ignoring ASCII case and surrounding spaces."""
    lowercased = F.translate(F.trim(asset), ascii_uppercase, ascii_lowercase)
    canonical = when_asset_class(
        lowercased, {name.lower(): F.lit(name) for name in ASSET_CLASSES}
    )
    return F.when(asset.isin(*ASSET_CLASSES), asset).otherwise(canonical)


def cleansed_assets(book: Book) -> DataFrame:
    """Return one valid row per asset id, with a normalized class and its basis as ``market_value``.

    A valid row has a known client, a price for its date and a basis. Deduplication keeps the latest
    row, breaking ties by highest basis. Duplicate input rows do not affect the result.
    """
    # Safe to broadcast: there is only one row per date.
    prices = F.broadcast(
        max_per_date(book.stocks, "stock_price").toDF(
            "date_market_value", "stock_price"
        )
    )
    normalized = book.assets.withColumn("asset", normalize_asset_class(F.col("asset")))
    priced = with_basis(normalized.join(prices, "date_market_value")).select(
        *ASSET_SCHEMA.names
    )
    valid_assets = filter_by_keys(priced.dropna(), distinct_client_ids(book.investors))
    dedup_order = [
        F.desc("date_market_value"),
        F.desc("market_value"),
        "client_id",
        "asset",
    ]
    return first_per_group(valid_assets, ["asset_id"], dedup_order)


def cleansed_fluctuation(
    cleansed: DataFrame, stocks: DataFrame, terms: Terms
) -> DataFrame:
    """Compute per-client totals from the output of ``cleansed_assets``."""
    exposures = (
        with_unit_weight(cleansed, terms.as_of)
        .groupBy("client_id")
        .agg(*exposure_sums())
    )
    totals = with_current_value(in_range(exposures), stocks, terms)
    return totals.select(
        "client_id", F.col("holdings").alias("asset_count"), *value_and_change_columns()
    )


def carried_quote_fluctuation(book: Book, terms: Terms) -> DataFrame:
    """Compute per-client totals, forward-filling missing prices instead of dropping assets.

    ``rescued_count`` is the number of assets included only because of the forward fill.
    """
    priced = with_basis(_with_carried_price(book.assets, book.stocks))
    valued = filter_valued_classes(
        priced.filter(F.isnotnull("market_value")), book.stocks, terms.as_of
    )
    exposures = (
        with_unit_weight(valued, terms.as_of)
        .join(quote_days(book.stocks), "date_market_value", "left")
        .groupBy("client_id")
        .agg(*exposure_sums(), F.count_if(F.isnull("quotes")).alias("rescued_count"))
        .join(distinct_client_ids(book.investors), "client_id")
    )
    return with_current_value(in_range(exposures), book.stocks, terms).select(
        "client_id",
        F.col("holdings").alias("asset_count"),
        "rescued_count",
        *value_and_change_columns(),
    )


def _with_carried_price(assets: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add prices with an as-of join, implemented as an equi-join on forward-filled daily prices."""
    daily_prices = forward_fill(stocks, "stock_price")
    last_quote_date = (
        max_per_date(stocks, "stock_price").agg(F.max("quote_date")).scalar()
    )
    dated_assets = assets.filter(F.isnotnull("date_market_value"))
    # Safe to broadcast: there is only one row per day.
    return dated_assets.withColumn(
        "day", F.least("date_market_value", last_quote_date)
    ).join(F.broadcast(daily_prices), "day", "left")
