"""Historical client reports, stored as a Parquet table partitioned by valuation date."""

from __future__ import annotations

import calendar
import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from worthbook.functions.money import null_safe_add, times
from worthbook.model import REPORT_SCHEMA, Book, Rates
from worthbook.operators.exposures import (
    class_basis_sums,
    daily_drift,
    exposure_sums,
    rated_total,
    running_sums,
    stock_total,
)
from worthbook.operators.quotes import price_array, price_history
from worthbook.operators.report import (
    REPORT_KEY,
    finish_report,
    join_client_listings,
    prepare_report_assets,
    prepare_report_quotes,
)
from worthbook.plans.portions import repartition_with_salt
from worthbook.sources import storage

log = logging.getLogger(__name__)

HISTORY_SCHEMA = StructType([StructField("valuation_day", DateType()), *REPORT_SCHEMA])

_PARTITION = "valuation_day="
_SUCCESS_MARKER = "_SUCCESS"


def month_ends(year: int) -> list[date]:
    """Return the last day of each month in ``year``."""
    return [
        date(year, month, calendar.monthrange(year, month)[1]) for month in range(1, 13)
    ]


def reports_on_days(book: Book, days: Iterable[date], rates: Rates) -> DataFrame:
    """Build each day's report from the assets dated on or before it, with bounded task sizes.

    Each asset is aggregated once, in the first period that includes it. Running sums per client
    carry it forward to later periods. In that window, a skewed client has a row per day and salt.
    """
    days = sorted(set(days))
    first_day, last_day = days[0], days[-1]
    day_offsets = [(day - first_day).days for day in days]
    prices = price_history(prepare_report_quotes(book.stocks), first_day, last_day)

    value_date = F.col("date_market_value")
    first_period = F.when(value_date <= first_day, 0)
    for period, day in enumerate(days[1:], start=1):
        first_period = first_period.when(value_date <= day, period)
    eligible = book.assets.filter(value_date <= last_day)
    assets, num_partitions = repartition_with_salt(
        eligible["client_id", "asset", "market_value", value_date], "client_id"
    )
    period_exposures = (
        prepare_report_assets(assets, book.stocks, first_day)
        .groupBy("client_id", "portion", first_period.alias("period"))
        .agg(*exposure_sums(), *class_basis_sums())
        .drop("portion")
        .repartition(num_partitions, "client_id")
    )
    clients = book.investors.select(*REPORT_KEY).repartition(
        num_partitions, "client_id"
    )
    valued = join_client_listings(period_exposures, clients, "period").withColumns(
        {"rated": rated_total(rates.signed()), "drift": daily_drift(rates.signed())}
    )

    period_window = Window.partitionBy(*REPORT_KEY).orderBy("period")
    period = F.col("period")
    last_period = F.lead(period, 1, len(days)).over(period_window) - 1
    cumulative = (
        running_sums(valued, period_window, "basis", "stock_units", "rated", "drift")
        .withColumn(
            "periods", F.when(period <= last_period, F.sequence(period, last_period))
        )
        .withColumn("period", F.explode("periods"))
    )
    value_components = {
        "rated": F.col("rated") + times("drift", F.lit(day_offsets)[period]),
        "stock": stock_total(
            price_array(prices[offset] for offset in day_offsets)[period]
        ),
    }
    totals = cumulative.withColumns(value_components).select(
        F.lit(days)[period].alias("valuation_day"),
        *REPORT_KEY,
        F.col("basis").alias("market_value"),
        null_safe_add(F.col("rated"), F.col("stock")).alias("current_market_value"),
    )
    return finish_report(totals)


@dataclass(frozen=True)
class ReportHistory:
    """Report table partitioned by date. A partition is complete once it has a success marker."""

    spark: SparkSession
    folder: str

    def finished_days(self) -> list[date]:
        partitions = storage.list_entry_names(self.spark, self.folder)
        return [
            date.fromisoformat(name.removeprefix(_PARTITION))
            for name in partitions
            if name.startswith(_PARTITION)
            and storage.exists(self.spark, f"{self.folder}/{name}/{_SUCCESS_MARKER}")
        ]

    def read(self) -> DataFrame:
        """Read the reports from completed partitions."""
        reports = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.folder)
        completed = reports.filter(F.col("valuation_day").isin(self.finished_days()))
        return completed.select(*HISTORY_SCHEMA.names)

    def backfill(self, book: Book, days: Iterable[date], rates: Rates) -> list[date]:
        """Build any missing or incomplete partitions for ``days`` and return their dates."""
        missing_days = sorted(set(days) - set(self.finished_days()))
        if missing_days:
            self.rebuild(book, missing_days, rates)
        return missing_days

    def rebuild(self, book: Book, days: Iterable[date], rates: Rates) -> None:
        """Overwrite the partitions for ``days``, leaving all other partitions unchanged."""
        partitions = {day: f"{self.folder}/{_PARTITION}{day}" for day in days}
        old_files = {
            path: storage.list_entry_names(self.spark, path)
            for path in partitions.values()
        }
        reports = reports_on_days(book, partitions.keys(), rates)
        writer = storage.get_overwrite_writer(reports, self.folder).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("valuation_day").parquet(self.folder)
        for path, files in old_files.items():
            # Dynamic overwrite skips partitions with no output rows, so clear their stale data.
            if files and files == storage.list_entry_names(self.spark, path):
                storage.get_overwrite_writer(
                    reports.drop("valuation_day").limit(0), path
                ).parquet(path)
            storage.write_text(self.spark, f"{path}/{_SUCCESS_MARKER}", "")
        log.info("stored the reports of %d days in %s", len(partitions), self.folder)
