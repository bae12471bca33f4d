"""Queries that run the batch jobs end to end and return their persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worthbook.jobs.backfill import ReportHistory, month_ends
from worthbook.jobs.valuation import InputFiles, run_valuation
from worthbook.model import YEAR_END
from worthbook.plans.workspace import scratch_folder, run_concurrently
from worthbook.sources.archive import restore_csv_files, restore_documents
from worthbook.sources.config import write_rates
from worthbook.sources.csv_files import (
    ASSET_FILES,
    INVESTOR_FILES,
    REPORT_FILES,
    read_written_csv,
)
from worthbook.sources.tables import read_book, read_tables


def valuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived input files, run the year-end valuation and read back the CSV report."""
    folder = scratch_folder(spark, "valuation")
    inputs = InputFiles.within(folder)
    config_path = f"{folder}/rates.json"
    report_path = f"{folder}/report"
    clients, assets, quotes = read_tables(
        spark, data_dir, "investor_lines", "asset_lines", "stock_files"
    )
    run_concurrently(
        spark,
        lambda: restore_csv_files(assets, inputs.assets, ASSET_FILES),
        lambda: restore_csv_files(clients, inputs.clients, INVESTOR_FILES),
        lambda: restore_documents(quotes, inputs.stocks),
    )
    write_rates(spark, YEAR_END.rates, config_path)
    run_valuation(spark, inputs, report_path, YEAR_END.as_of, config_path)
    return read_written_csv(spark, report_path, REPORT_FILES)


def backfill_month_end_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the year's month-end reports into a table partitioned by valuation date."""
    history = ReportHistory(spark, scratch_folder(spark, "report-history"))
    history.backfill(
        read_book(spark, data_dir), month_ends(YEAR_END.as_of.year), YEAR_END.rates
    )
    return history.read()
