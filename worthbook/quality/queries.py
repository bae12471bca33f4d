"""Data quality and cleansing queries over the year-end book in a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worthbook.model import YEAR_END
from worthbook.plans.workspace import scratch_folder
from worthbook.quality import coverage, profiling, quarantine, repairs
from worthbook.sources.tables import (
    read_book,
    read_table,
    read_tables,
    materialize_table,
)


def unvalued_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets that the report silently drops or cannot fully value, with the reason."""
    return coverage.unvalued_assets(read_book(spark, data_dir))


def unreported_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients missing from the report, with the reason."""
    return coverage.unreported_clients(read_book(spark, data_dir))


def report_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the asset rows read, dropped, duplicated and reported per asset class."""
    return coverage.control_totals(read_book(spark, data_dir))


def quote_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date ranges without quotes, and the assets each gap excludes from the report."""
    return coverage.quote_calendar_gaps(
        *read_tables(spark, data_dir, "assets", "stocks")
    )


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and distinct counts and the top value frequency per input column."""
    return profiling.profile_book(read_book(spark, data_dir))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids and quote dates, and whether their rows are identical or conflict."""
    return profiling.find_duplicate_book_keys(read_book(spark, data_dir))


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find market value outliers per asset class and month, which are likely data entry errors."""
    return profiling.value_outliers(read_table(spark, data_dir, "assets"))


def quarantine_asset_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and rejection reason of each invalid record in the asset files."""
    folder = scratch_folder(spark, "strict-intake")
    lines = read_table(spark, data_dir, "asset_lines")
    result = quarantine.quarantine_asset_lines(
        lines, f"{folder}/assets", f"{folder}/quarantine"
    )
    return result.rejected.drop("raw_line")


def cleansed_fluctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-client totals after normalizing asset classes and deduplicating assets."""
    book = read_book(spark, data_dir)
    cleansed = materialize_table(
        repairs.cleansed_assets(book), scratch_folder(spark, "cleansed-assets")
    )
    return repairs.cleansed_fluctuation(cleansed, book.stocks, YEAR_END)


def carried_quote_fluctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-client totals, forward-filling the price for dates without a quote."""
    return repairs.carried_quote_fluctuation(read_book(spark, data_dir), YEAR_END)
