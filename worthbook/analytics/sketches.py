"""Single-pass estimates from mergeable sketches, whose size does not grow with the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthbook.functions.dates import month_label, month_of
from worthbook.functions.money import to_double, to_money
from worthbook.functions.valuation import asset_class
from worthbook.model import ALL, Book, Terms
from worthbook.operators.holdings import valued_holdings

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def distinct_holders(assets: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Count rows and approximate distinct owners by asset class and month, with subtotals.

    Subtotals merge the per-group HyperLogLog sketches. The default sketch size has a standard
    error of 0.8%.
    """
    sketches = (
        assets.filter(F.isnotnull("client_id") & F.isnotnull("date_market_value"))
        .groupBy(
            asset_class(F.col("asset")).alias("asset_class"),
            month_of("date_market_value").alias("month"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("client_id", log2_buckets).alias("sketch"),
        )
    )
    return (
        sketches.cube("asset_class", "month")
        .agg(
            F.sum("rows").alias("asset_rows"), F.hll_union_agg("sketch").alias("sketch")
        )
        .select(
            F.coalesce("asset_class", F.lit(ALL)).alias("asset_class"),
            month_label("month").alias("valued_month"),
            "asset_rows",
            F.hll_sketch_estimate("sketch").alias("holders"),
        )
    )


def change_quantiles(
    book: Book, terms: Terms, levels: Sequence[int] = PERCENTILES, accuracy: int = 4_000
) -> DataFrame:
    """Estimate quantiles of per-holding change by class, with rank error at most ``1/accuracy``."""
    change = to_double(F.col("current") - to_money("market_value"))
    quantiles = F.percentile_approx(change, [level / 100 for level in levels], accuracy)
    quantiles_by_level = F.map_from_arrays(F.lit(list(levels)), quantiles)
    return (
        valued_holdings(book, terms)
        .groupBy("asset")
        .agg(F.count("*").alias("holdings"), quantiles_by_level.alias("by_level"))
        .select("*", F.explode("by_level").alias("percent_level", "value_change"))
        .select("asset", "percent_level", "holdings", "value_change")
    )


def heavy_holders(assets: DataFrame, one_in: int = 500) -> DataFrame:
    """Find heavy hitters: clients that own at least ``1/one_in`` of the rows.

    Clients with less than half that share are never returned. The frequent-items sketch is sized to
    keep its error below a quarter of that share, and the threshold is midway between the two bounds.
    """
    top_k = F.expr(f"approx_top_k(client_id, {2 * one_in}, {20 * one_in})")
    return (
        assets.filter(F.isnotnull("client_id"))
        .agg(top_k.alias("heaviest"), F.count("*").alias("total_rows"))
        .select(F.inline("heaviest").alias("client_id", "estimated_rows"), "total_rows")
        .filter(4 * one_in * F.col("estimated_rows") >= 3 * F.col("total_rows"))
    )
