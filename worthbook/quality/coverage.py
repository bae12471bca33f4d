"""Coverage checks that explain which assets and clients are missing from the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worthbook.functions.money import (
    to_report_amounts,
    or_zero,
    split,
    sum_money,
    sum_split_amounts,
    times,
)
from worthbook.functions.valuation import asset_class
from worthbook.model import ASSET_SCHEMA, OTHER, STOCKS, Book
from worthbook.operators.weights import (
    basis_columns,
    distinct_client_ids,
    listings,
    quote_days,
    sum_bases,
)
from worthbook.plans.joins import join_skewed
from worthbook.plans.workspace import checkpoint


def unvalued_assets(book: Book) -> DataFrame:
    """Return asset rows the report drops or cannot fully value, with the first matching reason."""
    is_stock = F.col("asset") == STOCKS
    reason = (
        F.when(F.isnull("client_id"), "no_client")
        .when(F.isnull("listings"), "unknown_client")
        .when(F.isnull("date_market_value"), "no_date")
        .when(F.isnull("quotes"), "no_quote")
        .when(asset_class(F.col("asset")) == OTHER, "unknown_class")
        .when(is_stock & (F.col("prices") == 0), "no_price")
        .when(~is_stock & F.isnull("market_value"), "no_value")
    )
    joined = join_skewed(
        _with_quote_days(book), listings(book.investors), "client_id", how="left"
    )
    flagged_assets = joined.select(*ASSET_SCHEMA.names, reason.alias("reason"))
    return flagged_assets.filter(F.isnotnull("reason"))


def control_totals(book: Book) -> DataFrame:
    """Reconcile the asset table's row counts and values with the report, by asset class.

    Invariant: ``holdings = asset_rows - without_client - without_quote + extra_holdings``.
    """
    split_value = split("market_value")
    client_totals = (
        _with_quote_days(book)
        .withColumns(basis_columns())
        .groupBy("client_id", asset_class(F.col("asset")).alias("asset_class"))
        .agg(
            F.count("*").alias("rows"),
            F.count("quotes").alias("quoted_rows"),
            F.sum("quotes").alias("matches"),
            sum_bases().alias("basis"),
            sum_split_amounts(*split_value).alias("recorded"),
            sum_split_amounts(*split_value, where="quotes IS NULL").alias("unquoted"),
        )
    )
    is_known_client = F.isnotnull("listings")
    holdings = F.col("listings") * F.col("matches")
    joined = client_totals.join(
        listings(book.investors), "client_id", "left"
    ).withColumns(
        {
            "basis": F.when(is_known_client, times("basis", F.col("listings"))),
            "dropped": F.when(is_known_client, F.col("unquoted")).otherwise(
                F.col("recorded")
            ),
        }
    )
    count_exprs = {
        "asset_rows": F.col("rows"),
        "without_client": F.when(~is_known_client, F.col("rows")),
        "without_quote": F.when(is_known_client, F.col("rows") - F.col("quoted_rows")),
        "extra_holdings": holdings - F.col("quoted_rows"),
        "holdings": holdings,
    }
    return joined.groupBy("asset_class").agg(
        *[or_zero(F.sum(expr)).alias(name) for name, expr in count_exprs.items()],
        *to_report_amounts(
            reported_basis=sum_money("basis"), dropped_value=sum_money("dropped")
        ),
    )


def unreported_clients(book: Book) -> DataFrame:
    """Return known clients that have no assets, or no assets with a matching quote date."""
    client_stats = (
        _with_quote_days(book)
        .groupBy("client_id")
        .agg(
            F.count("*").alias("asset_rows"),
            F.count("quotes").alias("quoted_rows"),
            F.max("date_market_value").alias("newest_date"),
        )
    )
    return (
        distinct_client_ids(book.investors)
        .join(client_stats, "client_id", "left")
        .filter(or_zero("quoted_rows") == 0)
        .select(
            "client_id",
            F.when(F.isnull("asset_rows"), "no_assets")
            .otherwise("no_quote")
            .alias("reason"),
            or_zero("asset_rows").alias("asset_rows"),
            "newest_date",
        )
    )


def quote_calendar_gaps(assets: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return each date range without quotes, with its asset and owner counts and last prior price.

    The calendar spans the dates of both tables, so it may begin and end with a gap.
    """
    gaps = checkpoint(_find_quote_gaps(assets, stocks))
    gap_date = F.explode(F.sequence("gap_start", "gap_end")).alias("date_market_value")
    # Safe to broadcast because there is only one row per unquoted day.
    unquoted_days = F.broadcast(gaps.select("gap_start", gap_date))
    affected_counts = (
        assets.join(unquoted_days, "date_market_value")
        .groupBy("gap_start")
        .agg(
            F.count("*").alias("asset_rows"),
            F.count_distinct("client_id").alias("owners"),
        )
    )
    return gaps.join(affected_counts, "gap_start", "left").select(
        "gap_start",
        "gap_end",
        (F.datediff("gap_end", "gap_start") + 1).alias("gap_days"),
        or_zero("asset_rows").alias("asset_rows"),
        or_zero("owners").alias("owners"),
        F.col("last_price").cast("double"),
    )


def _find_quote_gaps(assets: DataFrame, stocks: DataFrame) -> DataFrame:
    """Find gaps between quote dates, using a sentinel one day beyond each end of the calendar."""
    quotes = stocks.select(F.col("quote_date").alias("day"), "stock_price")
    sentinel_dates = (
        quotes.select("day")
        .union(assets.select("date_market_value"))
        .agg(
            F.array(F.date_sub(F.min("day"), 1), F.date_add(F.max("day"), 1)).alias(
                "days"
            )
        )
        .select(F.explode("days").alias("day"))
    )
    boundary_dates = (
        quotes.unionByName(sentinel_dates, allowMissingColumns=True)
        .filter(F.isnotnull("day"))
        .groupBy("day")
        .agg(F.max("stock_price").alias("stock_price"))
    )
    # An unpartitioned window is safe here because there is only one row per date.
    date_window = Window.orderBy("day")
    return boundary_dates.select(
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub(F.lead("day").over(date_window), 1).alias("gap_end"),
        F.last("stock_price", ignorenulls=True).over(date_window).alias("last_price"),
    ).filter(F.col("gap_start") <= F.col("gap_end"))


def _with_quote_days(book: Book) -> DataFrame:
    """Left-join daily quote aggregates to the assets, keeping exactly one row per asset row."""
    return book.assets.join(quote_days(book.stocks), "date_market_value", "left")
