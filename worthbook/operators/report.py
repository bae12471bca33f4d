"""The client report: how much each portfolio has changed since its assets were last valued."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthbook.functions.money import (
    null_safe_add,
    percentage,
    round_to_cents,
    to_cents,
    to_double,
)
from worthbook.model import INVESTOR_SCHEMA, REPORT_SCHEMA, Book, Terms
from worthbook.operators.exposures import exposure_sums, rated_total, stock_total
from worthbook.operators.quotes import latest_price
from worthbook.operators.weights import (
    any_basis,
    scale_by_listings,
    build_weighted_assets,
)

REPORT_KEY = tuple(INVESTOR_SCHEMA.names)
REPORT_MEASURES = tuple(name for name in REPORT_SCHEMA.names if name not in REPORT_KEY)


def client_report(book: Book, terms: Terms | None = None) -> DataFrame:
    """Compute each client's basis, current value, and absolute and percentage change.

    Returns one row per client id, name and surname with a holding. A holding of an unknown asset
    class adds to the basis only, so it appears as a total loss. If ``terms`` is omitted, the book
    is valued as of today at the default rates.
    """
    return finish_report(client_totals(book, terms or Terms()))


def client_totals(book: Book, terms: Terms) -> DataFrame:
    """Compute the exact total basis and current value for each report row, as MONEY."""
    exposures = report_exposures(book.assets, book.stocks, terms.as_of)
    client_exposures = join_client_listings(
        exposures, book.investors.select(*REPORT_KEY)
    )
    return valued_totals(client_exposures, prepare_report_quotes(book.stocks), terms)


def totals_by_client_id(book: Book, terms: Terms) -> DataFrame:
    """Sum basis and current value per client id for comparing runs. Only the sums are rounded."""
    weighted_assets = build_weighted_assets(
        book.assets, book.stocks, terms.as_of, any_basis
    )
    exposures = weighted_assets.groupBy("client_id").agg(*exposure_sums())
    joined = join_client_listings(exposures, book.investors.select("client_id"))
    return shown(
        with_rounded_totals(valued_totals(joined, book.stocks, terms, ["client_id"]))
    )


def prepare_report_quotes(stocks: DataFrame) -> DataFrame:
    """Round quote prices to cents for the report."""
    return stocks.withColumn("stock_price", to_cents("stock_price"))


def prepare_report_assets(
    assets: DataFrame, stocks: DataFrame, as_of: date
) -> DataFrame:
    """Build the report's weighted assets across all asset classes, with values rounded to cents."""
    rounded_assets = assets.withColumn("market_value", to_cents("market_value"))
    client_assets = rounded_assets.filter(F.col("client_id").isNotNull())
    return build_weighted_assets(
        client_assets, prepare_report_quotes(stocks), as_of, any_basis
    )


def report_exposures(assets: DataFrame, stocks: DataFrame, as_of: date) -> DataFrame:
    """Aggregate exposures per client id, including unknown clients. ``assets`` may be a stream."""
    return (
        prepare_report_assets(assets, stocks, as_of)
        .groupBy("client_id")
        .agg(*exposure_sums())
    )


def join_client_listings(
    exposures: DataFrame, clients: DataFrame, *dimensions: str
) -> DataFrame:
    """Join exposures to each distinct row of ``clients``, scaled by that row's occurrence count.

    ``dimensions`` are the non-measure columns of ``exposures`` other than ``client_id``.
    """
    client_counts = clients.groupBy(*clients.columns).agg(
        F.count("*").alias("listings")
    )
    measures = exposures.drop("client_id", *dimensions).columns
    return scale_by_listings(exposures.join(client_counts, "client_id"), *measures)


def valued_totals(
    exposures: DataFrame,
    stocks: DataFrame,
    terms: Terms,
    key_cols: Sequence[str] = REPORT_KEY,
) -> DataFrame:
    """Value client exposures, returning ``key_cols`` with the total basis and current value."""
    subtotals = {
        "rated": rated_total(terms.rates.signed()),
        "stock": stock_total(latest_price(stocks, terms.as_of)),
    }
    return exposures.withColumns(subtotals).select(
        *key_cols,
        F.col("basis").alias("market_value"),
        null_safe_add(F.col("rated"), F.col("stock")).alias("current_market_value"),
    )


def with_rounded_totals(totals: DataFrame) -> DataFrame:
    """Round both totals to cents. Holdings are never rounded individually."""
    total_cols = ("market_value", "current_market_value")
    return totals.withColumns(
        {name: round_to_cents(F.col(name)) for name in total_cols}
    )


def with_absolute_fluctuation(totals: DataFrame) -> DataFrame:
    """Add the change from the basis to the rounded current value."""
    change = F.col("current_market_value") - F.col("market_value")
    return totals.withColumn("absolute_assets_value_fluctuation", change)


def with_percentage_fluctuation(totals: DataFrame) -> DataFrame:
    """Add the absolute change as a percentage of the basis; null where the basis is zero."""
    change = percentage(
        F.col("absolute_assets_value_fluctuation"), F.col("market_value")
    )
    return totals.withColumn(
        "percentage_assets_value_fluctuation", change.cast("double")
    )


def shown(totals: DataFrame) -> DataFrame:
    """Cast the report amount columns present in ``totals`` to double."""
    amount_cols = [name for name in totals.columns if name in REPORT_MEASURES[:-1]]
    return totals.withColumns({name: to_double(name) for name in amount_cols})


def finish_report(totals: DataFrame) -> DataFrame:
    """Derive the report's four measures from the exact totals."""
    return (
        totals.transform(with_rounded_totals)
        .transform(with_absolute_fluctuation)
        .transform(with_percentage_fluctuation)
        .transform(shown)
    )
