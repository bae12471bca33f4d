"""Queries that load archived source files or export tables, and return the data as read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worthbook.model import YEAR_END
from worthbook.operators.report import client_report
from worthbook.plans.workspace import scratch_folder
from worthbook.sources import archive, csv_files, json_files
from worthbook.sources.csv_files import (
    ASSET_FILES,
    INVESTOR_FILES,
    REPORT_FILES,
    CsvLayout,
)
from worthbook.sources.tables import read_book, read_table, materialize_table


def scan_clients_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived client CSV files and read their records."""
    return _round_trip_csv_lines(
        read_table(spark, data_dir, "investor_lines"), INVESTOR_FILES
    )


def scan_assets_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived asset CSV files and read their records."""
    return _round_trip_csv_lines(
        read_table(spark, data_dir, "asset_lines"), ASSET_FILES
    )


def scan_stocks_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived quote JSON files and read their records as string columns."""
    folder = scratch_folder(spark, "quote-files")
    archive.restore_documents(read_table(spark, data_dir, "stock_files"), folder)
    raw_quotes = json_files.parse_raw_quotes(json_files.read_documents(spark, folder))
    return raw_quotes.select(*json_files.QUOTE_KEYS)


def cast_stock_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and cast the archived quotes directly, without restoring them to files."""
    documents = read_table(spark, data_dir, "stock_files")
    return json_files.cast_quotes(json_files.parse_raw_quotes(documents))


def load_investor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the client files into a typed table."""
    return materialize_table(
        scan_clients_csv(spark, data_dir), scratch_folder(spark, "investors")
    )


def load_asset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the asset files into a typed table, with malformed fields set to null."""
    return materialize_table(
        scan_assets_csv(spark, data_dir), scratch_folder(spark, "assets")
    )


def load_stock_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quote files as typed rows."""
    return json_files.cast_quotes(scan_stocks_json(spark, data_dir))


def export_investors_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the client list to CSV, preserving special characters in names."""
    return _round_trip_csv_rows(
        read_table(spark, data_dir, "investors"), INVESTOR_FILES
    )


def export_assets_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the asset register to CSV."""
    return _round_trip_csv_rows(read_table(spark, data_dir, "assets"), ASSET_FILES)


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the year-end report to CSV."""
    return _round_trip_csv_rows(
        client_report(read_book(spark, data_dir), YEAR_END), REPORT_FILES
    )


def write_dataset_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the asset register as valuation job input and read it back with that job's reader."""
    folder = scratch_folder(spark, "asset-files")
    csv_files.write_csv(read_table(spark, data_dir, "assets"), folder, ASSET_FILES)
    return csv_files.read_csv(spark, folder, ASSET_FILES)


def export_stocks_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON array of quotes per year and return each quote with its file and position."""
    return json_files.read_written_quotes(spark, _export_quotes(spark, data_dir))


def write_stocks_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quotes as valuation job input and read them back with that job's reader."""
    return json_files.read_quotes(spark, _export_quotes(spark, data_dir))


def _round_trip_csv_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    folder = scratch_folder(lines.sparkSession, "csv-files")
    archive.restore_csv_files(lines, folder, layout)
    return csv_files.read_csv(lines.sparkSession, folder, layout)


def _round_trip_csv_rows(df: DataFrame, layout: CsvLayout) -> DataFrame:
    folder = scratch_folder(df.sparkSession, "csv-export")
    csv_files.write_csv(df, folder, layout)
    return csv_files.read_written_csv(df.sparkSession, folder, layout)


def _export_quotes(spark: SparkSession, data_dir: str) -> str:
    folder = scratch_folder(spark, "quote-export")
    json_files.write_quotes(read_table(spark, data_dir, "stocks"), folder)
    return folder
