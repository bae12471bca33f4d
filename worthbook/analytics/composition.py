"""Portfolio composition: asset allocation, return attribution and largest holdings."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worthbook.functions.money import to_report_amounts, in_range, or_zero, to_double
from worthbook.functions.valuation import asset_class, factor_sign
from worthbook.model import ASSET_CLASSES, STOCKS, Book, Terms
from worthbook.operators.exposures import (
    client_class_values,
    exposure_sums,
    class_column_name,
    with_current_value,
)
from worthbook.operators.holdings import revalue, with_quote
from worthbook.operators.quotes import latest_price
from worthbook.operators.weights import (
    any_basis,
    with_unit_weight,
    listings,
    scale_by_listings,
    build_weighted_assets,
)
from worthbook.plans.ordered import top_per_group


def class_allocation(book: Book, terms: Terms) -> DataFrame:
    """Return each client's current value by asset class, largest class and Herfindahl index.

    Shares are computed over the classes with a positive total, and are null if there are none.
    """
    values = {name: F.col(class_column_name(name, "value")) for name in ASSET_CLASSES}
    max_value = F.col("largest")
    main_class = F.coalesce(
        *[F.when(values[name] == max_value, name) for name in sorted(values)]
    )
    positive_values = [
        F.greatest(to_double(value), F.lit(0.0)) for value in values.values()
    ]
    total_value = reduce(add, positive_values)
    sum_of_squares = reduce(add, [value * value for value in positive_values])
    return (
        client_class_values(book, terms)
        .withColumn("largest", F.greatest(*values.values()))
        .select(
            "client_id",
            *to_report_amounts(
                *[class_column_name(name, "value") for name in ASSET_CLASSES]
            ),
            F.when(max_value > 0, main_class).alias("main_class"),
            F.try_divide(to_double(max_value), total_value).alias("main_share"),
            F.try_divide(sum_of_squares, total_value * total_value).alias(
                "concentration"
            ),
        )
    )


def fluctuation_attribution(book: Book, terms: Terms) -> DataFrame:
    """Attribute each client's value change to asset classes, in percentage points of total basis.

    All holdings are included, as in the client report, so ``Other`` shows the apparent loss from
    unknown asset classes.
    """
    exposures = (
        build_weighted_assets(book.assets, book.stocks, terms.as_of, any_basis)
        .groupBy("client_id", asset_class(F.col("asset")).alias("asset_class"))
        .agg(*exposure_sums())
    )
    scaled = scale_by_listings(
        exposures.join(listings(book.investors), "client_id"), *exposures.columns[2:]
    )
    basis = or_zero("basis")
    change = F.col("current") - basis
    # Each window partition has at most five rows, one per asset class.
    total_basis = F.sum(basis).over(Window.partitionBy("client_id"))
    contribution = F.try_divide(100 * to_double(change), to_double(total_basis))
    return with_current_value(scaled, book.stocks, terms).select(
        "client_id",
        "asset_class",
        *to_report_amounts(market_value=basis, value_change=change),
        contribution.alias("contribution_points"),
    )


def largest_holdings(book: Book, terms: Terms, top_n: int = 3) -> DataFrame:
    """Return each client's top holdings by value, with their share of all positive-value holdings.

    Duplicate client rows multiply holdings: if a client appears twice, each holding takes two ranks.
    """
    value = F.col("current_market_value")
    listing_count = F.col("listings")
    positive_holdings = _filter_positive_value(book, terms)
    sort_order = [F.desc("current"), F.asc_nulls_last("asset_id"), "asset"]
    top_holdings = top_per_group(positive_holdings, ["client_id"], sort_order, top_n)
    exposures = positive_holdings.groupBy("client_id").agg(*exposure_sums())
    matched_exposures = in_range(exposures.join(listings(book.investors), "client_id"))
    totals = with_current_value(matched_exposures, book.stocks, terms).select(
        "client_id", "listings", to_double("current").alias("wealth")
    )
    share = F.try_divide(value, F.col("wealth") * listing_count)
    return (
        top_holdings.join(totals, "client_id")
        .withColumn(
            "copy",
            F.explode(F.sequence(F.lit(1), F.least(listing_count, F.lit(top_n)))),
        )
        .withColumn("place", (F.col("place") - 1) * listing_count + F.col("copy"))
        .filter(F.col("place") <= top_n)
        .select(
            "client_id",
            F.col("place").cast("int"),
            "asset_id",
            "asset",
            value,
            share.alias("portfolio_share"),
        )
    )


def _filter_positive_value(book: Book, terms: Terms) -> DataFrame:
    """Return quoted, revalued assets with a positive current value.

    The filter checks only signs, so it does not need to compute the value itself.
    """
    asset = F.col("asset")
    signed_value = F.col("market_value") * factor_sign(
        asset, F.col("age_days"), terms.rates
    )
    is_positive = F.when(
        asset == STOCKS, latest_price(book.stocks, terms.as_of) > 0
    ).otherwise(signed_value > 0)
    revalued = revalue(with_quote(book.assets, book.stocks), book.stocks, terms)
    return with_unit_weight(revalued, terms.as_of).filter(
        F.isnotnull("market_value") & is_positive
    )
