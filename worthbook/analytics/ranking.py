"""Cross-client rankings and distributions, computed without a single-partition global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthbook.functions.money import (
    to_report_amounts,
    percentage,
    round_to_cents,
    sum_money,
    to_double,
)
from worthbook.model import ALL, ASSET_CLASSES, Book, Terms
from worthbook.operators.exposures import (
    client_class_values,
    client_exposures,
    class_column_name,
)
from worthbook.plans.joins import join_skewed
from worthbook.plans.ordered import SlicedWindowGroups, top_per_group
from worthbook.plans.workspace import checkpoint


def top_movers(book: Book, terms: Terms, top_n: int = 100) -> DataFrame:
    """Return the clients with the largest gains and losses, ranked by change rounded to cents."""
    change = F.col("value_change")
    movers = (
        client_exposures(book, terms)
        .withColumn("value_change", round_to_cents(F.col("current") - F.col("basis")))
        .withColumn("direction", F.when(change > 0, "gain").when(change < 0, "loss"))
    )
    top_df = top_per_group(
        movers, ["direction"], [F.abs(change).desc(), "client_id"], top_n
    )
    amounts = to_report_amounts(market_value=F.col("basis"), value_change=change)
    return top_df.filter(change != 0).select(
        "direction", "place", "client_id", *amounts
    )


def wealth_ranking(book: Book, terms: Terms) -> DataFrame:
    """Rank every client by basis and by current value, rounded to cents. Ties share a rank."""
    measures = ["basis", "current"]
    rounded_cols = [round_to_cents(F.col(name)).alias(name) for name in measures]
    totals = checkpoint(
        client_exposures(book, terms).select("client_id", *rounded_cols)
    )
    ranked_df = _with_ranks(totals, measures).withColumn(
        "clients", totals.agg(F.count("*")).scalar()
    )
    return ranked_df.select(
        "client_id",
        *to_report_amounts(
            market_value=F.col("basis"), current_market_value=F.col("current")
        ),
        "basis_rank",
        "current_rank",
        (F.col("basis_rank") - F.col("current_rank")).alias("places_gained"),
        F.expr("int(1 + 10 * (current_rank - 1) div clients) AS decile"),
    )


def _with_ranks(totals: DataFrame, measures: list[str]) -> DataFrame:
    """Add ``<measure>_rank`` for each measure, using a single sort of the distinct amounts."""
    amounts = (
        totals.unpivot([], measures, "measure", "amount")
        .groupBy("measure", "amount")
        .count()
    )
    rank_window = SlicedWindowGroups(["measure"], [F.desc("amount")])
    running_counts = rank_window.with_sums(amounts, clients=F.col("count"))
    rank = F.col("running_clients") - F.col("count") + 1
    for measure in measures:
        ranks = running_counts.filter(F.col("measure") == measure).select(
            "amount", rank
        )
        totals = join_skewed(totals, ranks.toDF(measure, f"{measure}_rank"), measure)
    return totals


def wealth_concentration(book: Book, terms: Terms) -> DataFrame:
    """Measure the concentration of positive wealth across clients, per asset class and overall.

    The Gini coefficient is computed from ranks, which avoids comparing every pair of clients.
    """
    columns = {name: class_column_name(name, "value") for name in ASSET_CLASSES} | {
        ALL: "current"
    }
    structs = [
        F.struct(F.lit(asset).alias("asset"), F.col(column).alias("wealth"))
        for asset, column in columns.items()
    ]
    wealth = F.col("wealth")
    rank = F.col("running_owners")
    owner_count = F.col("total_owners")
    positive_df = (
        client_class_values(book, terms)
        .select(F.inline(F.array(*structs)))
        .filter(wealth > 0)
    )
    ranked_df = SlicedWindowGroups(["asset"], [wealth.desc()]).with_sums(
        positive_df, owners=F.lit(1)
    )

    total = to_double(sum_money(wealth))
    top_percent_wealth = F.sum(F.when(100 * (rank - 1) < owner_count, wealth))
    gini_numerator = F.sum(to_double(wealth) * (owner_count + 1 - 2 * rank))
    return ranked_df.groupBy("asset").agg(
        F.count("*").alias("owners"),
        total.alias("total_value"),
        (to_double(F.max(wealth)) / total).alias("largest_share"),
        (to_double(top_percent_wealth) / total).alias("top_percent_share"),
        (gini_numerator / (F.count("*") * total)).alias("gini"),
    )


def fluctuation_histogram(book: Book, terms: Terms, band_width: int = 5) -> DataFrame:
    """Bucket clients with a positive basis by their percentage change in value."""
    basis, change = F.col("basis"), F.col("change")
    band_start = (
        F.floor(percentage(change, basis) / band_width).cast("long") * band_width
    )
    bands = (
        client_exposures(book, terms)
        .filter(basis > 0)
        .withColumn("change", F.col("current") - basis)
        .groupBy(band_start.alias("band_start"))
        .agg(
            F.count("*").alias("client_count"),
            *to_report_amounts(
                market_value=sum_money(basis), value_change=sum_money(change)
            ),
        )
    )
    cumulative_df = SlicedWindowGroups([], ["band_start"]).with_sums(
        bands, clients=F.col("client_count")
    )
    share = F.col("running_clients") / F.col("total_clients")
    return cumulative_df.select(*bands.columns, share.alias("cumulative_share"))
