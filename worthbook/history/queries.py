"""Queries that apply the first half-year's change log to the year-end register and compare them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from worthbook.history import backtest, movements, performance, timeline
from worthbook.history.changelog import split_by_day
from worthbook.history.stored import StoredRegister, StoredReport
from worthbook.model import HALF_YEAR_END, YEAR_END
from worthbook.plans.workspace import scratch_folder
from worthbook.sources.tables import (
    read_book,
    read_table,
    read_tables,
    materialize_table,
)

ARRIVAL_BATCHES = 3
MONTHLY_CLOSES = [date(2025, month, 1) for month in range(2, 8)]


def merge_asset_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the stored register in arrival order and return the result."""
    register = StoredRegister(spark, scratch_folder(spark, "register"))
    register.create(read_table(spark, data_dir, "assets"))
    for version, batch in _arrival_batches(spark, data_dir):
        register.merge(version, batch)
    return register.read()


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored half-year report for the clients affected by each batch."""
    book = read_book(spark, data_dir)
    report = StoredReport(book, HALF_YEAR_END, scratch_folder(spark, "report"))
    report.create()
    for version, batch in _arrival_batches(spark, data_dir):
        report.refresh(version, batch)
    return report.read()


def asset_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each asset's versions and validity intervals as an SCD Type 2 table."""
    history = timeline.version_history(read_table(spark, data_dir, "asset_updates"))
    return materialize_table(history, scratch_folder(spark, "asset-versions"))


def late_update_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets whose month-end state must be restated because of a late-arriving update."""
    return timeline.late_restatements(
        read_table(spark, data_dir, "asset_updates"), MONTHLY_CLOSES
    )


def client_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll forward recorded value per client by additions, disposals, transfers and appraisals."""
    return movements.client_roll_forward(
        *read_tables(spark, data_dir, "assets", "asset_updates")
    )


def valuation_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each client's half-year change in value to time, price and updates."""
    book = read_book(spark, data_dir)
    updates = read_table(spark, data_dir, "asset_updates")
    return movements.valuation_bridge(book, updates, YEAR_END.as_of, HALF_YEAR_END)


def ownership_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return asset transfers between clients, by previous and new owner."""
    return movements.ownership_transfers(
        *read_tables(spark, data_dir, "assets", "asset_updates")
    )


def realised_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain or loss on each asset a client no longer holds, which the report omits."""
    tables = read_tables(spark, data_dir, "assets", "asset_updates", "stocks")
    return performance.realised_gains(*tables, HALF_YEAR_END.rates)


def time_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's half-year return, adjusted for additions, disposals and transfers."""
    tables = read_tables(spark, data_dir, "assets", "asset_updates", "stocks")
    return performance.time_weighted_returns(*tables, YEAR_END.as_of, HALF_YEAR_END)


def appraisal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the default daily rates against subsequent appraisals."""
    updates = read_table(spark, data_dir, "asset_updates")
    return backtest.appraisal_backtest(updates, HALF_YEAR_END.rates)


def _arrival_batches(spark: SparkSession, data_dir: str) -> enumerate[DataFrame]:
    updates = read_table(spark, data_dir, "asset_updates")
    return enumerate(split_by_day(updates, "received_at", ARRIVAL_BATCHES), start=1)
